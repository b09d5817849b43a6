"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import random
import re
from hashlib import sha256

from tests.extracts import read_rows
from tests.helpers import to_multiset
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS
from tradelens.llm import queries
from tradelens.llm.pii import find_personal_data, mask_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def by_patterns(text):
    """Return reference spans for the base PII types, using one full regex scan per type."""
    spans = []
    for pii_type, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                int(char)
                for position, digit in enumerate(digits)
                for char in str(digit << position % 2)
            )
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 13 <= len(digits) <= 19
                    and luhn_sum % 10 == 0
                )
                or (pii_type == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return spans


def test_anchor_based_detection_matches_full_regex_scan_on_random_texts(frame):
    fragments = [*"@@..++ -()a0é🧩٣", "1.2", ".255", ".256", "007", "x.yz", "a@b.c"]
    fragments += ["4111 1111 1111 1111", "+1 555", "0100"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(4_000)]
    spans_by_doc = dict(find_personal_data(frame(enumerate(texts))).collect())
    assert {span.kind for spans in spans_by_doc.values() for span in spans} == set(
        PATTERNS
    )
    assert spans_by_doc == dict(enumerate(map(by_patterns, texts)))


def test_pii_query_counts_and_hashes_base_spans(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(corpus_dir, "documents")
    }
    for doc_id, *counts, digest, all_spans in queries.personal_data(
        spark, corpus_dir
    ).collect():
        spans = by_patterns(texts.pop(doc_id))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert counts == [
            sum(span[0] == pii_type for span in spans) for pii_type in PATTERNS
        ]
        assert digest == sha256(
            serialized_spans.encode()
        ).hexdigest() and all_spans.startswith(serialized_spans)
    assert not texts


def test_masks_only_validated_values_found_by_url_schemes_and_keywords(frame):
    expected_by_input = {
        "🧩 jo@example.org, or jo [at] example [dot] org.": "🧩 [EMAIL], or [SPELLED_EMAIL].",
        "See ftp://jo:pw@example.org/a or https://example.org/users/jo.": "See [URL] or [URL].",
        "IBAN: GB82 WEST 1234 5698 7654 32 today": "IBAN: [IBAN] today",
        "SSN 219-09-9999, Account no. 12-345678.": "SSN [SSN], Account no. [ACCOUNT].",
        'Tel.: (030) 555 0100; API_KEY="abc123def456"': 'Tel.: [LOCAL_PHONE]; API_KEY="[SECRET]"',
        "from 192.0.2.1@example.org by +1 (555) 555-0100": "from [EMAIL] by [PHONE]",
    }
    non_pii_texts = [
        "https://example.org/docs?page=2 and version 1.2.3.400",
        "IBAN GB82 WEST 1234 5698 7654 33, SSN 000-12-3456, card 4111 1111 1111 1112",
        "Take into account 2024, the hotel 1234567 and the token: something.",
    ]
    masked_df = mask_personal_data(
        frame(enumerate([*expected_by_input, *non_pii_texts]))
    ).select("doc_id", "text")
    assert to_multiset(masked_df) == to_multiset(
        enumerate([*expected_by_input.values(), *non_pii_texts])
    )


def test_updates_n_chars_only_for_masked_texts(frame):
    docs_df = frame(
        [("to a@b.c", 8), ("plain", None), (None, 3)], "text string, n_chars bigint"
    )
    masked_df = mask_personal_data(docs_df).select("text", "n_chars")
    assert to_multiset(masked_df) == to_multiset(
        [("to [EMAIL]", 10), ("plain", None), (None, 3)]
    )


def test_preserves_edge_case_rows_and_detects_pii_at_end_of_long_text(
    frame, odd_documents
):
    assert to_multiset(mask_personal_data(odd_documents)) == to_multiset(odd_documents)
    spans_df = find_personal_data(
        frame([*EDGE_CASE_DOCUMENTS, (6, f"{LONG_TEXT} a@b.c")])
    )
    email_span = ("email", len(LONG_TEXT) + 1, len(LONG_TEXT) + 6)
    assert to_multiset(spans_df) == to_multiset(
        [*((doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS), (6, [email_span])]
    )


def test_handles_empty_input(no_documents):
    assert find_personal_data(no_documents).isEmpty()
    assert mask_personal_data(no_documents).columns == no_documents.columns
