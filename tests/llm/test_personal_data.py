"""Tests for PII detection against reference regexes. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from shiftledger.llm import queries
from shiftledger.llm.personal_data import find_personal_data, mask_text
from tests.llm.support import (
    make_documents,
    uses_python_worker,
    read_texts,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows

CARD_NUMBER = "4111111111111111"


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def _is_valid_card(match):
    digits = _extract_digits(match)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}


def _assert_base_spans(spark, corpus_dir):
    spans_df = queries.personal_data_spans(spark, corpus_dir)
    texts = sorted(read_texts(corpus_dir).items())
    assert not uses_python_worker(spans_df)
    for (doc_id, text), (*summary, spans) in zip(
        texts, collect_rows(spans_df), strict=True
    ):
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        ]
        base_spans = ",".join(sum(spans_by_kind, []))
        assert summary == [
            doc_id,
            *map(len, spans_by_kind),
            hashlib.sha256(base_spans.encode()).hexdigest(),
        ], text
        assert spans.startswith(base_spans)


def test_base_spans_match_reference_regexes(spark, corpus):
    _assert_base_spans(spark, corpus)


def test_base_spans_match_reference_on_random_fragments(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        *"@..+- (_1😀\n",
        "a@b.c",
        "x",
        "255",
        "256",
        "0000000000007",
        "1.2.3",
        "+49 30 ",
        "123456",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    _assert_base_spans(spark, write_corpus(tmp_path, documents=enumerate(texts)))


MASKING_CASES = {
    None: None,
    "": "",
    "nothing here in version 2.0.": "nothing here in version 2.0.",
    "😀 a.b@example.org, 192.0.2.1 and 192.0.2.256": "😀 [EMAIL], [IP] and 192.0.2.256",
    f"{CARD_NUMBER}@example.org +1 (555) 010-0000": "[EMAIL] [PHONE]",
    f"order {CARD_NUMBER}, 4111111111111112": "order [CARD], 4111111111111112",
    f"{CARD_NUMBER} {CARD_NUMBER}": "[PAN] [PAN]",
    f"invoice {CARD_NUMBER} {CARD_NUMBER}": f"invoice {CARD_NUMBER} {CARD_NUMBER}",
    "Amex 378282246310005": "Amex [PAN]",
    "lot 378282246310005": "lot 378282246310005",
    "to GB82 WEST 1234 5698 7654 32.": "to [IBAN].",
    "to GB83 WEST 1234 5698 7654 32.": "to GB83 WEST 1234 5698 7654 32.",
    "123-45-6789 is my SSN, not 000-45-6789": "[SSN] is my SSN, not 000-45-6789",
    "part 123-45-6789": "part 123-45-6789",
    "call (555) 010-0000": "call [TEL]",
    "see +1 (555) 010-0000 192.0.2.1 now": "see [TEL] [IP] now",
    "+1 555 010 0000 20240110123": "[TEL] 20240110123",
    "+1234567890123456789": "+1234567890123456789",
    "recall 555 010-0000": "recall 555 010-0000",
    f'token = "{"0f" * 20}"': 'token = "[SECRET]"',
    f"commit {'0f' * 20}": f"commit {'0f' * 20}",
}


def _mask_documents(docs):
    return find_personal_data(docs).withColumn(
        "masked", mask_text(col("text"), col("spans"))
    )


def test_masking_depends_on_checksums_and_context(spark):
    docs = make_documents(spark, MASKING_CASES)
    rows = _mask_documents(
        with_conflicting_columns(
            docs.union(docs.selectExpr("NULL", "text")), "spans", "start", "kind"
        )
    ).collect()
    assert (
        len(rows) == 2 * len(MASKING_CASES)
        and {row.text: row.masked for row in rows} == MASKING_CASES
    )
    scores = {row.text.split()[0]: row.spans[0].score for row in rows if row.spans}
    assert (scores["order"], scores["Amex"]) == pytest.approx((0.5, 0.6))


def test_long_runs_and_many_matches_do_not_overflow_or_hang(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "+1" + "(" * 300_000]
    texts = [*runs, "x@" + "a." * 150_000, "é a@b.cd\n" * 20_000]
    masked = [
        text
        for _, text in collect_rows(
            _mask_documents(make_documents(spark, texts)), "doc_id", "masked"
        )
    ]
    assert masked == [*runs, "[EMAIL].", "é [EMAIL]\n" * 20_000]
