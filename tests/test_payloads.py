"""Decoding of landed responses, with malformed and unusual bodies.

All payload bodies below are made up for the tests.
"""

from datetime import datetime

import pytest

T = datetime(2026, 10, 10, 1, 0, 7)


def test_landing_row_counts_on_sample_lake(spark, lake):
    """Every usable landing row yields rows and every other one is quarantined."""
    from marketlake.plans import jobs
    from marketlake.sources.lake import read_table

    rejects = jobs.payload_rejects(spark, lake)
    sent = read_table(spark, lake, "sentiment_payloads").count()
    sent_rows = jobs.land_sentiment_payloads(spark, lake).count()
    sent_rejects = rejects.filter("source = 'sentiment_payloads'").count()
    assert sent_rows + sent_rejects == sent
    meta = read_table(spark, lake, "metadata_payloads").count()
    assert jobs.ingest_coin_metadata(spark, lake).count() + rejects.filter("source = 'metadata_payloads'").count() == meta
