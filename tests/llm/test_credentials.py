"""Tests for secret detection and linking against Python regexes and hand-written cases. All credentials are fake."""

import hashlib
import random
import re
import time

from fluebook.llm.credentials import (
    CREDENTIAL_PATTERNS,
    STRONG_KINDS,
    find_secrets,
    redact_secrets,
)
from fluebook.llm.queries import secret_findings
from tests.comparing import collect_by_key, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
    with_clashing_columns,
)

FAKE_ACCESS_KEY = "AKIA" + "TEST" * 4
FAKE_SECRET = "Made0Up1For2This3Test4Only"
FAKE_HEX_KEY = "0123456789abcdef" * 2

STRONG_RULES = [
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(STRONG_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (("assign", "access", "hex")[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


def reference_links(text, max_gap):
    """Return the weak spans that have a complementary match nearby, by comparing all pairs of matches."""
    scope_boundaries = [
        match.start()
        for match in re.finditer(
            r"(?a)\n(?=[ \t\r]*(\n|---|\[[\w .-]+\][ \t\r]*\n))", text
        )
    ]
    matches = [
        (rule, *match.span(1))
        for rule in CREDENTIAL_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
    ]
    strong_spans = [(start, end) for _, start, end in reference_spans(text)]
    candidates = [
        (rule, start, end, sum(offset <= start for offset in scope_boundaries))
        for rule, start, end in matches
        if end - start >= rule.min_length
        and (
            rule.is_strong or not any(a <= start and end <= b for a, b in strong_spans)
        )
    ]
    return {
        (rule.kind, start, end)
        for rule, start, end, scope in candidates
        for other_rule, other_start, other_end, other_scope in candidates
        if not rule.is_strong
        and scope == other_scope
        and rule.is_secret != other_rule.is_secret
        if 0 <= max(other_start - end, start - other_end) <= max_gap
    }


def find_linked_values(spark, texts):
    spans_by_doc = collect_by_key(
        find_secrets(documents(spark, texts)), "doc_id", "spans"
    )
    return [
        [
            (kind.removeprefix("linked_"), text[start:end])
            for kind, start, end in spans_by_doc[i]
            if kind not in STRONG_KINDS
        ]
        for i, text in enumerate(texts)
    ]


def test_job_matches_reference_regexes_on_sample_data(spark, medium_data):
    expected = {}
    for doc_id, text in load_sample_texts(spark, medium_data).items():
        spans = reference_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected[doc_id] = (
            *[sum(span[0] == kind for span in spans) for kind in STRONG_KINDS],
            digest,
        )
    findings_df = secret_findings(spark, medium_data)
    assert (
        collect_by_key(
            findings_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
        )
        == expected
    )


def test_strong_spans_match_reference_on_edge_case_and_random_texts(spark, as_if_huge):
    rng = random.Random(8)
    fragments = [
        "token",
        "SECRET",
        "api_key",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\r",
        "🙂",
        "é",
        "abc",
        FAKE_ACCESS_KEY,
        FAKE_HEX_KEY[:12],
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "secret: token: abcdefg",
        "a" * 500_000,
        f"🙂 token={FAKE_HEX_KEY} host=a " * 2_000,
    ]
    docs = with_clashing_columns(
        documents(spark, texts), "spans", "found", "start", "kind"
    )
    spans_by_doc = collect_by_key(find_secrets(docs), "doc_id", "spans")
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span) for span in spans_by_doc[doc_id] if span.kind in STRONG_KINDS
        ] == reference_spans(text)


def test_reports_full_assignment_but_redacts_only_its_value(spark):
    docs = documents(
        spark, ['🙂 my_Token": "abcdef" secret=short', f"passwd={FAKE_HEX_KEY}"]
    )
    spans_by_doc = collect_by_key(find_secrets(docs), "doc_id", "spans")
    assert [tuple(span) for span in spans_by_doc[0]] == [("assign", 5, 20)]
    assert [tuple(span) for span in spans_by_doc[1]] == [
        ("assign", 0, 39),
        ("hex", 7, 39),
    ]
    expected = {0: '🙂 my_Token": "[REDACTED]" secret=short', 1: "passwd=[REDACTED]"}
    assert collect_by_key(redact_secrets(docs), "doc_id", "text") == expected


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        FAKE_SECRET: [],
        "user=ann host=db.example.com": [],
        f"client_id={FAKE_SECRET}": [],
        f"pwd=abc {FAKE_SECRET}": [],
        f"https://example.com/watch/{FAKE_SECRET}": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [("secret", FAKE_SECRET)],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [],
        "[one]\nuser=ann\n[two]\npwd=abc\n": [],
        f"10.0.0.1:22 {FAKE_HEX_KEY}": [("endpoint", "10.0.0.1:22")],
        "sql://ann:x!y@db.test:5432/a": [
            ("identifier", "ann"),
            ("secret", "x!y"),
            ("endpoint", "db.test:5432"),
        ],
    }
    assert find_linked_values(spark, list(cases)) == list(cases.values())


def test_links_matches_up_to_max_gap_inclusive(spark):
    orders = [(FAKE_ACCESS_KEY, FAKE_SECRET), (FAKE_SECRET, FAKE_ACCESS_KEY)]
    for gap, expected in ((200, [("secret", FAKE_SECRET)]), (201, [])):
        texts = [
            " " * indent + a + " " * gap + b
            for indent in range(0, 402, 3)
            for a, b in orders
        ]
        assert find_linked_values(spark, texts) == [expected] * len(texts)


def test_linking_matches_all_pairs_reference(spark):
    rng = random.Random(3)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET,
        FAKE_HEX_KEY,
        "user=ann",
        "pwd=abc",
        "host=db.test",
        "10.0.0.1",
        "\n\n",
        "\n[a]\n",
        "🙂" * 25,
        "é",
    ]
    texts = [" ".join(rng.choices(fragments, k=12)) for _ in range(300)]
    spans_by_doc = collect_by_key(
        find_secrets(documents(spark, texts), max_gap=30), "doc_id", "spans"
    )
    for doc_id, text in enumerate(texts):
        assert {
            tuple(span)
            for span in spans_by_doc[doc_id]
            if span.kind not in STRONG_KINDS
        } == reference_links(text, 30)


def test_redaction_time_is_comparable_to_scan_time_on_long_log(spark):
    text = "".join(
        f"🙂 é {'·' * (number % 9)} {number:032x}\n" for number in range(100_000)
    )
    docs = documents(spark, [text])
    scan_start = time.monotonic()
    assert find_secrets(docs).selectExpr("size(spans)").first()[0] == 100_000
    scan_end = time.monotonic()
    redacted_df = redact_secrets(docs)
    assert redacted_df.first().text == re.sub("[0-9a-f]{32}", "[REDACTED]", text)
    assert time.monotonic() - scan_end < 5 * (scan_end - scan_start)
    assert not re.search("Python|InArrow", get_physical_plan(redacted_df))


def test_redaction_masks_every_span_and_nothing_else(spark):
    cases = {
        None: None,
        "": "",
        "plain 🙂": "plain 🙂",
        FAKE_HEX_KEY: "[REDACTED]",
        f'🙂 token = "x{FAKE_HEX_KEY}y" é user=ann!': '🙂 token = "[REDACTED]" é user=[REDACTED]!',
    }
    docs = with_clashing_columns(documents(spark, list(cases)), "gaps", "tail")
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert collect_by_key(redacted_df, "doc_id", "text") == dict(
        enumerate(cases.values())
    )
    assert find_secrets(redacted_df).filter("size(spans) > 0").count() == 0


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(
        spark,
        [
            f"{FAKE_HEX_KEY} {FAKE_HEX_KEY}",
            f"{FAKE_HEX_KEY} {FAKE_HEX_KEY}",
            f" {FAKE_HEX_KEY}",
            FAKE_HEX_KEY,
        ],
        ids=[1, 1, 1, None],
    )
    actual = sorted(
        (
            (row.doc_id, [span.start for span in row.spans])
            for row in find_secrets(docs).collect()
        ),
        key=repr,
    )
    assert actual == [(1, [0, 33]), (1, [0, 33]), (1, [1]), (None, [0])]
    assert (
        find_secrets(documents(spark, [])).count()
        == redact_secrets(documents(spark, [])).count()
        == 0
    )
