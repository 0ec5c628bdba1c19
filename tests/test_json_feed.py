"""Test JSON parsing and validation. All files are synthetic, and many are intentionally malformed."""

import json
import random
from datetime import date

import pytest
from coverbook.session import settings
from coverbook.sources.feeds import CLAIM_FEED
from coverbook.tables import CLAIMS
from tests import plain_loader
from tests.support import records, collect_sorted_tuples, write_files

VALID_RECORD = '{"claim_id": "C1", "paid_amount": 1.5}'

VALIDATION_CASES = {
    "one_line.json": (f"[{VALID_RECORD},{VALID_RECORD}]", 2, None),
    "indented.json": (json.dumps([json.loads(VALID_RECORD)] * 3, indent=2), 3, None),
    "commas_first.json": (
        f"\n[\n{VALID_RECORD}\n,\n{VALID_RECORD}\n,{{\n}}\n]\n\n",
        3,
        None,
    ),
    "empty_array.json": ("[ ]", 0, None),
    "empty_array_on_two_lines.json": ("[\n]", 0, None),
    "brackets_in_text.json": ('[{"cause": "}],{\\"[\\\\"}]', 1, None),
    "escaped_key.json": ('[{"c\\u0061use": null}]', 1, None),
    "lines.jsonl": (f"{VALID_RECORD}\n\n {VALID_RECORD} \n", 2, None),
    "no_lines.jsonl": ("\n", 0, None),
    "no_bytes.jsonl": ("", 0, None),
    "no_bytes.json": ("", None, "bad_json"),
    "windows.jsonl": (f"\ufeff{VALID_RECORD}\r\n\r\n", 1, None),
    "list_without_brackets.json": ('[{"cause": {}, {}, {}, {}}]', None, "bad_json"),
    "nothing.json": ("\n", None, "bad_json"),
    "cut_off.json": (f'[{VALID_RECORD},\n{{"claim_id": "C', None, "bad_json"),
    "unclosed.json": (f"[{VALID_RECORD}", None, "bad_json"),
    "cut_off_after_comma.json": (f"[\n{VALID_RECORD},\n", None, "bad_json"),
    "cut_off_at_once.json": ("[", None, "bad_json"),
    "no_array.json": (VALID_RECORD, None, "bad_json"),
    "two_arrays.json": (f"[{VALID_RECORD}]\n[{VALID_RECORD}]", None, "bad_json"),
    "no_comma.json": (f"[{VALID_RECORD} {VALID_RECORD}]", None, "bad_json"),
    "last_comma.json": (f"[{VALID_RECORD},]", None, "bad_json"),
    "number_in_array.json": (f"[{VALID_RECORD}, 5]", None, "bad_json"),
    "null_in_array.json": (f"[null, {VALID_RECORD}]", None, "bad_json"),
    "array_in_array.json": (f"[[{VALID_RECORD}]]", None, "bad_json"),
    "text_after.json": (f"[{VALID_RECORD}] x", None, "bad_json"),
    "single_quotes.json": ("[{'cause': 'x'}]", None, "bad_json"),
    "not_a_number.json": ('[{"paid_amount": NaN}]', None, "bad_json"),
    "leading_zero.json": ('[{"paid_amount": 01}]', None, "bad_json"),
    "break_in_text.json": ('[{"cause": "a\nb"}]', None, "bad_json"),
    "array.jsonl": (f"[{VALID_RECORD}]", None, "bad_json"),
    "two_on_a_line.jsonl": (f"{VALID_RECORD},{VALID_RECORD}", None, "bad_json"),
    "blank_line.jsonl": (f"{VALID_RECORD}\n \n", None, "bad_json"),
    "json_before_key.jsonl": ('{"branch": 1}\n{', None, "bad_json"),
    "unknown_null.json": ('[{"branch": null}]', 1, "unknown_key"),
    "capital_key.json": ('[{"Cause": "x"}, {"paid_amount": "x"}]', 2, "unknown_key"),
    "amount_as_text.json": ('[{"paid_amount": "5"}]', 1, "bad_value"),
    "id_as_number.json": ('[{"claim_id": 5}]', 1, "bad_value"),
    "flag.json": ('[{"cause": true}]', 1, "bad_value"),
    "nested.json": (
        f'[{{"cause": [\n{VALID_RECORD},\n{VALID_RECORD}]}}, {VALID_RECORD}]',
        2,
        "bad_value",
    ),
    "impossible_day.json": ('[{"loss_date": "2023-02-29"}]', 1, "bad_value"),
    "empty_day.json": ('[{"loss_date": ""}]', 1, "bad_value"),
    "too_large.json": ('[{"paid_amount": 1e16}]', 1, "bad_value"),
}


def test_validation_results_match_for_files_and_archived_lines(spark, tmp_path):
    file_contents = {
        f"claims_{name}": case[0] for name, case in VALIDATION_CASES.items()
    }
    expected = sorted(
        (f"claims_{name}", *case[1:]) for name, case in VALIDATION_CASES.items()
    )
    assert (
        collect_sorted_tuples(
            CLAIM_FEED.validate_lines(
                plain_loader.create_lines_df(spark, file_contents)
            )
        )
        == expected
    )
    source_files = CLAIM_FEED.delivered_files(
        spark, write_files(tmp_path, file_contents)
    )
    assert collect_sorted_tuples(CLAIM_FEED.validate_files(source_files)) == expected


def generate_random_file(rng, is_jsonl):
    valid_values = {
        "claim_id": ["C1", "end", None],
        "cause": ['{"a": [1', "}],", "\\", "é \n", "", ', "paid_amount": 5'],
        "paid_amount": [0, -12.345, 1e-7, None],
        "loss_date": ["2024-02-29", None],
    }
    objects = [
        {
            key: rng.choice(valid_values[key])
            for key in rng.sample(list(valid_values), rng.randint(0, 4))
        }
        for _ in range(rng.randint(0, 4))
    ]
    if rng.random() < 0.3:
        objects.append(
            {
                "cause": rng.choice(
                    [[{}, {"a": 1}, {}, {"a": [{}]}, {}], {"cause": {}}, 5, False]
                )
            }
        )
    text = (
        "\n".join(map(json.dumps, objects))
        if is_jsonl
        else json.dumps(objects, indent=rng.choice([None, 1]))
    )
    for _ in range(rng.choice([0, 1, 1, 2])):
        offset = rng.randint(0, len(text))
        mutation = rng.choice([*'{}[],:"\\\n 5', "", "{}", "{},", "],[", "null"])
        text = text[:offset] + mutation + text[offset + rng.randint(0, 1) :]
    return text


@pytest.fixture
def small_tasks(spark):
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, spark_conf):
        yield


MANY_CLAIMS = [{"claim_id": f"C{i:04d}", "paid_amount": i} for i in range(1000)]
