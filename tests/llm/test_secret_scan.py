"""Test secret detection and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import math
import re
import string
from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import make_docs_df, prose, with_conflicting_columns, write_corpus
from tests.support import assert_rows_equal, rows
from tillroll.llm import queries
from tillroll.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)

RANDOM_KEY = "q7Zx3Lk9Vb2Nw8Rt5Yh1Pj4Md6Gs0Fc"
SCANNER = SecretScanner()


def find_known_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.finditer(assign_pattern, text, re.ASCII | re.IGNORECASE), 2, 8),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 16),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 32),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, matches, group, min_length in rules
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


SECRET_KEYWORDS = ["token", "Api_KEY", "PASSWD", "to\N{KELVIN SIGN}en"]
TEXT_FRAGMENTS = [
    *SECRET_KEYWORDS,
    "=",
    ": ",
    " ",
    '"',
    "AKIA",
    "Q7ZX3L",
    "😀",
    "ab12" * 4,
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_known_patterns_match_reference_implementation(text):
    assert [
        span for span in SCANNER.spans(text) if span.kind != "entropy"
    ] == find_known_spans(text)


@given(st.text("abcd12", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, window):
    def entropy(substring):
        return -sum(
            n / window * math.log2(n / window) for n in Counter(substring).values()
        )

    expected = [
        entropy(text[start : start + window]) for start in range(len(text) - window + 1)
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.digits + "ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_random_keys_with_high_recall(alphabet):
    keys = ["".join(Random(seed).choices(alphabet, k=40)) for seed in range(500)]
    n_detected = sum(SCANNER.spans(f"é {key}.") == [("entropy", 2, 42)] for key in keys)
    assert n_detected >= 0.95 * len(keys)


def test_sliding_window_detects_key_in_low_entropy_string():
    assert SCANNER.spans("z" * 500 + RANDOM_KEY + "z" * 500) == [("entropy", 0, 1031)]


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2b8c1e-9d47-4a65-b0e3-7c5d1a96f284",
        f"sha512-{RANDOM_KEY}",
        "AbstractSingletonProxyFactoryBeanQuickJump",
        "/usr/share/doc/libjpeg-turbo8/changelog_v2/2019-04-17",
        "Donaudampfschifffahrtselektrizitaetenhauptbetriebswerk",
        "THEQUICKBROWNFOXJUMPSOVERTHELAZYDOG",
        string.ascii_letters + string.digits,
        f"{RANDOM_KEY}EXAMPLEKEY",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert SecretScanner(allow_list=()).spans(harmless) or "dampf" in harmless
    assert SCANNER.spans(harmless) == []


@pytest.mark.parametrize(
    "around", ["https://h.org/example/{}", "example_key_{}", "/{}/01234567"]
)
def test_redacts_key_adjacent_to_placeholder(around):
    assert RANDOM_KEY not in SCANNER.redact(around.format(RANDOM_KEY), "#")


def test_allow_list_does_not_suppress_known_patterns():
    assert SecretScanner(allow_list=[".*"]).spans("token=my-example") == [
        ("assign", 6, 16)
    ]


def test_edge_case_rows_are_fully_scanned_and_redacted(spark):
    long_text = prose(1, 500_000)
    doc_rows = [(1, None), (None, ""), *[(2, f"😀 {RANDOM_KEY}!")] * 2]
    doc_rows.append((3, f"{long_text} token={'f' * 32}"))
    docs_df = with_conflicting_columns(
        make_docs_df(spark, doc_rows), "secrets", "changed"
    )
    end = len(long_text) + 39
    expected_spans = [(1, []), (None, []), *[(2, [("entropy", 2, 33)])] * 2]
    expected_spans.append((3, [("assign", end - 32, end), ("hex", end - 32, end)]))
    assert_rows_equal(find_secrets(docs_df).select("doc_id", "secrets"), expected_spans)

    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected_rows = [(1, None), (None, ""), *[(2, "😀 [REDACTED]!")] * 2]
    expected_rows.append((3, f"{long_text} token=[REDACTED]"))
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected_rows)


def test_query_lists_all_spans_and_hashes_known_pattern_spans(spark, tmp_path):
    text = f"{RANDOM_KEY} secret: {'0a' * 16} AKIA{'B2' * 6}"
    data_dir = write_corpus(tmp_path, documents=[(1, text, None, None, None)])
    known_spans = "assign:32:72,hex:40:72,access:73:89"
    digest = hashlib.sha256(known_spans.encode()).hexdigest()
    expected = 1, 1, 1, 1, digest, f"entropy:0:31,{known_spans}"
    assert rows(queries.secret_spans(spark, data_dir)) == [expected]


def test_query_starts_assignment_span_at_keyword(spark, tmp_path):
    # In the last text, the keyword's first letter is also the last character of a hex sequence.
    spans_by_text = {
        """😀 "Api_Key" : 'hunter2hunter2' token=short""": "assign:3:29",
        f"token=AKIA{'B2' * 6}": "assign:0:22,access:6:22",
        f"{'0' * 31}apikey=12345678": "hex:0:32,assign:31:46",
    }
    documents = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(spans_by_text)
    ]
    spans_df = queries.secret_spans(spark, write_corpus(tmp_path, documents=documents))
    expected = [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in spans_by_text.values()
    ]
    assert_rows_equal(spans_df.select("spans", "base_sha256"), expected)


def test_ordinary_prose_has_no_entropy_spans(spark, sample):
    spans_df = queries.secret_spans(spark, sample)
    assert (
        spans_df.filter("n_assign > 0").count()
        and not spans_df.filter("spans LIKE '%entropy%'").count()
    )
