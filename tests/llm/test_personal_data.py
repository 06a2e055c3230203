"""Test PII rules against a reference implementation, and pattern bootstrapping. All identifiers are synthetic."""

import random
import re
import time

import pytest

from shirepulse.frames import create_literal_df
from shirepulse.llm import queries
from shirepulse.llm.identifiers import find_candidates, find_identifiers
from shirepulse.llm.personal_data import BootstrapConfig, find_personal_data
from shirepulse.llm.tables import read_corpus_table
from tests.llm.corpus import documents, prose


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def find_reference_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def collect_detected_pii(spark, texts, **options) -> set[tuple[str, str]]:
    rows = find_personal_data(documents(spark, enumerate(texts)), **options).collect()
    spans = [
        (texts[row.doc_id], span)
        for row in rows
        for span in row.spans
        if not span.by_rule
    ]
    return {(span.kind, text[span.start : span.end]) for text, span in spans}


def test_rules_match_reference_on_random_text():
    rng = random.Random(1)
    fragments = [
        *"ab.@@+- ().._%é😀0129\n",
        "a.b",
        "255",
        "256",
        "1.2",
        "0001",
        "4111111111111111",
        "4111 1111",
        "+1 ",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert find_identifiers(text) == find_reference_spans(text), text


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "a.", "@", "a@", "+1", "1 ", "(1) ", "a-", "a at ", "a dot ", "0"],
)
def test_matching_stays_fast_on_long_repetitive_text(unit):
    text = unit * 200_000 + ".1.1.1"
    start_time = time.process_time()
    list(find_candidates(text, find_identifiers(text)))
    assert time.process_time() - start_time < 5


def test_query_reports_only_rule_based_spans_on_sample_data(spark, sample_dir):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = (
        queries.personal_data(spark, sample_dir)
        .selectExpr("*", "sha2(spans, 256) AS all_sha256")
        .collect()
    )
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id] or "")
        assert row.spans == ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row.base_sha256 == row.all_sha256
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )


def test_bootstrapping_detects_unseen_formats_each_round(spark):
    local_numbers = [f"555-010-{n:04d}" for n in range(6)]
    lines = [
        *(f"Call me on +1 555 020 {n:04d}" for n in range(30)),
        *(f"call me on {number}" for number in local_numbers),
        *(f"Fax: {number}" for number in [*local_numbers, "(030) 123456"]),
        *(f"write to user{n}@mail.example" for n in range(6)),
        "Write to ann [at] mail [dot] example",
        *(f"the 10.0.0.{n} " + "the cat " * 20 for n in range(20)),
        *("the 1234567", "order 99887766", "call me on Monday", "call me on 12"),
    ]
    texts = [f"{prose(n, 5)}x{'y' * n} {line}" for n, line in enumerate(lines)]
    first_round_pii = {
        ("email", "ann [at] mail [dot] example"),
        *(("phone", number) for number in local_numbers),
    }
    assert (
        collect_detected_pii(spark, texts, settings=BootstrapConfig(rounds=1))
        == first_round_pii
    )
    assert collect_detected_pii(spark, texts) == {
        *first_round_pii,
        ("phone", "(030) 123456"),
    }


def test_bootstrapping_iterates_until_convergence(spark):
    seeds = [f"+1 555 020 {n:04d}" for n in range(3)]
    unseen = [f"555-010-{n:04d}" for n in range(8)]
    numbers = seeds + unseen
    # Each context pattern precedes three numbers known from earlier rounds and one new number.
    texts = [
        f"cue{'x' * step} {number}"
        for step in range(len(unseen))
        for number in numbers[step : step + 4]
    ]
    detected = collect_detected_pii(
        spark, texts, settings=BootstrapConfig(min_confidence=0.05)
    )
    assert detected == {("phone", number) for number in unseen}


def test_custom_seeds_add_pii_type_and_duplicates_add_no_support(spark):
    texts = (
        [f"passport no. X{n}234567" for n in range(5)]
        + ["ring +1 555 010 0000"] * 20
        + ["ring 7654321"]
    )
    seeds_df = create_literal_df(
        spark,
        [("passport", f"X{n}234567") for n in range(4)],
        "kind string, value string",
    )
    assert collect_detected_pii(spark, texts, seeds=seeds_df) == {
        ("passport", f"X{n}234567") for n in range(5)
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "😀 a@b.c")] * 2,
        (None, "1.2.3.4"),
        (4, "word " * 300_000 + "a@b.c"),
    ]
    result_rows = find_personal_data(documents(spark, rows)).orderBy("doc_id").collect()
    assert [
        [(span.kind, span.start, span.end) for span in row.spans] for row in result_rows
    ] == [
        [("ip", 0, 7)],
        [],
        [],
        [("email", 2, 7)],
        [("email", 2, 7)],
        [("email", 1_500_000, 1_500_005)],
    ]
