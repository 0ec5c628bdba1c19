"""Compare validation of the sample delivery, archived as tables of lines, with the reference loader."""

import pytest
from coverbook.sources.feeds import CLAIM_FEED, CSV_FEEDS
from coverbook.sources.queries import validate_csv_files, validate_json_files
from tests.plain_loader import read_archived_texts, verdicts
from tests.support import assert_same_rows, records


@pytest.fixture
def sample(data):
    return data["sf0.01"]


def test_csv_validation_matches_reference_loader(spark, sample):
    expected = [
        {"dataset": feed.dataset} | result
        for feed in CSV_FEEDS
        for result in verdicts(read_archived_texts(sample, feed), feed.records)
    ]
    assert_same_rows(records(validate_csv_files(spark, sample)), expected)


def test_json_validation_matches_reference_loader(spark, sample):
    expected = verdicts(read_archived_texts(sample, CLAIM_FEED), CLAIM_FEED.records)
    assert_same_rows(records(validate_json_files(spark, sample)), expected)
