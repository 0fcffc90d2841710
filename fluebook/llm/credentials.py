"""Detect and redact secrets in text, along with their identifiers and endpoints. Runs entirely in the JVM.

A *strong* match is always reported. A *weak* match, such as a host name, a user name or a random-looking
string, is reported only if it pairs with a nearby match in the same scope: a secret pairs with an identifier
or an endpoint, and vice versa. Blank lines, ``---`` lines and ``[section]`` headers start a new scope.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fluebook.functions.columns import evaluate_once
from fluebook.llm.batches import sanitize_text
from fluebook.llm.corpus import row_key
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import materialize_as_table

MAX_GAP = 200
MASK = "[REDACTED]"
STRONG_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one part of a credential. ``pattern`` captures the value in a single group that must end the match.

    Pairing and redaction apply to the value. The reported span is the value, or the full match if ``spans_match`` is set.
    Every match contains one of the ``signs`` substrings, which serve as a cheap prefilter for the regex.
    """

    kind: str
    pattern: str
    signs: tuple[str, ...] = ("",)
    min_length: int = 1
    spans_match: bool = False

    @property
    def is_secret(self) -> bool:
        """Whether the pattern matches a secret, as opposed to an identifier or an endpoint."""
        return self.kind in ("assign", "hex", "linked_secret")

    @property
    def is_strong(self) -> bool:
        """Whether matches are reported even when unpaired."""
        return self.kind in STRONG_KINDS


_ASSIGNMENT = (":", "=")
_URL = ("://",)
_DIGITS = tuple("0123456789")
_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"([A-Za-z0-9+/_.=-]+)"
_SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)"
_KEY_CHAR = "[A-Za-z0-9+/_-]"
_RANDOM_KEY_LOOKAHEAD = rf"(?={_KEY_CHAR}{{20}})(?={_KEY_CHAR}*[0-9])(?={_KEY_CHAR}*[a-z])(?={_KEY_CHAR}*[A-Z])"
_HOST = r"([A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]+)?)"
_URL_USER_CHAR = r"[^\s:/@\[\]]"
_URL_PASSWORD_CHAR = r"[^\s/@\[\]]"

# This order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        rf"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}{_VALUE}",
        _ASSIGNMENT,
        min_length=6,
        spans_match=True,
    ),
    CredentialPattern("access", r"(AKIA[A-Z0-9]{16,})", ("AKIA",)),
    CredentialPattern("hex", r"([0-9a-f]{24,})"),
    CredentialPattern(
        "linked_secret",
        rf"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|[_-]key|auth){_ASSIGNMENT_OPERATOR}{_VALUE}",
        _ASSIGNMENT,
    ),
    CredentialPattern(
        "linked_secret",
        rf"(?<!{_KEY_CHAR})(?<![.:]){_RANDOM_KEY_LOOKAHEAD}({_KEY_CHAR}++={{0,2}})",
        _DIGITS,
    ),
    CredentialPattern(
        "linked_secret", rf"://{_URL_USER_CHAR}*+:({_URL_PASSWORD_CHAR}++)(?=@)", _URL
    ),
    CredentialPattern(
        "linked_identifier",
        rf"(?i:user(?:_?name)?|login|(?:client|key|account)_?id){_ASSIGNMENT_OPERATOR}([\w.@-]+)",
        _ASSIGNMENT,
    ),
    CredentialPattern(
        "linked_identifier",
        rf"://({_URL_USER_CHAR}++)(?=:{_URL_PASSWORD_CHAR}++@)",
        _URL,
    ),
    CredentialPattern("linked_endpoint", rf"://(?:[^\s/@]*+@)?{_HOST}", _URL),
    CredentialPattern(
        "linked_endpoint",
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}(?!\w++://){_HOST}",
        _ASSIGNMENT,
    ),
    CredentialPattern(
        "linked_endpoint",
        r"(?<![\w.])((?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?)(?!\w|\.[0-9])",
        _DIGITS,
    ),
)

_SCOPE_DELIMITER = CredentialPattern(
    "scope", r"(\n)(?=[\x20\t\r]*+(?:\n|---|\[[\w .-]++\][\x20\t\r]*+\n))"
)
_SCAN_PATTERNS = (*CREDENTIAL_PATTERNS, _SCOPE_DELIMITER)
_KINDS = list(dict.fromkeys(part.kind for part in CREDENTIAL_PATTERNS))

_CHUNK_CHARS = 256
_CHUNK_PATTERN = f"(?s).{{1,{_CHUNK_CHARS}}}"


def find_secrets(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Return ``doc_id`` and ``spans``, a list of ``(kind, start, end)`` sorted by start, for each ``(doc_id, text)`` row.

    Offsets are zero-based code points, end exclusive. Paired matches are at most ``max_gap`` code points apart.
    An ``assign`` span runs from the secret's name to the end of its value.
    Null and empty texts have no spans. Duplicate rows and rows with null ids each produce their own output row.
    Each text is scanned in full regardless of length, so it must fit in a single task along with its matches.
    """
    scanned = _scan(docs)
    joined = lookup_join(
        scanned.select("doc"), _collect_spans(scanned, max_gap), ["doc"], "left"
    )
    return joined.selectExpr("doc.id AS doc_id", "coalesce(spans, array()) AS spans")


def redact_secrets(
    docs: DataFrame, max_gap: int = MAX_GAP, mask: str = MASK
) -> DataFrame:
    """Replace every :func:`find_secrets` span in ``text`` with ``mask``, preserving all rows and columns.

    For assignments, only the value is redacted, not the name.
    Overlapping or adjacent spans are merged into one mask. Texts without spans, including nulls, are unchanged.
    Duplicate rows are redacted identically. Time per text is linear in its length and number of spans.
    """
    spans = _select_reportable_matches(_scan(docs), max_gap).select(
        "doc", "start", "end"
    )
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_end = spans.withColumn("reached", F.max("end").over(preceding_window))
    gap = expr(
        "if(start <= reached, null, struct(nvl(reached, 0) AS after, start AS until))"
    )
    gaps = with_previous_end.groupBy("doc").agg(
        sort_array(collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
    )

    keyed_docs = docs.select(row_key("text").alias("doc"), struct("*").alias("row"))
    # Seeking to an offset scans the string from its start, so split each text into short chunks once.
    chunks = when(
        isnotnull("gaps"),
        regexp_extract_all(sanitize_text("row.text"), lit(_CHUNK_PATTERN), 0),
    )
    chunk_indices = (
        f"sequence(gap.after DIV {_CHUNK_CHARS}, gap.until DIV {_CHUNK_CHARS})"
    )
    unmasked_segments = expr(f"""transform(
        array_append(gaps, struct(tail AS after, size(pieces) * {_CHUNK_CHARS} AS until)),
        gap -> substr(
            array_join(transform({chunk_indices}, number -> get(pieces, int(number))), ''),
            gap.after % {_CHUNK_CHARS} + 1,
            gap.until - gap.after))""")
    redacted_text = when(isnull("gaps"), col("row.text")).otherwise(
        array_join(unmasked_segments, mask)
    )
    joined = lookup_join(keyed_docs, gaps, ["doc"], "left").withColumn(
        "pieces", evaluate_once(chunks)
    )
    return joined.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _scan(docs: DataFrame) -> DataFrame:
    """Extract each row's matches. Patterns that only matter near a secret run only on texts with a primary match."""
    primary_patterns = [
        part for part in _SCAN_PATTERNS if part.is_secret or part.is_strong
    ]
    context_patterns = [part for part in _SCAN_PATTERNS if part not in primary_patterns]
    texts = docs.select(row_key("text").alias("doc"), sanitize_text().alias("text"))
    with_primary_matches = texts.withColumn(
        "found", concat(*map(_extract_matches, primary_patterns))
    )
    all_matches = when(
        size("found") > 0, concat("found", *map(_extract_matches, context_patterns))
    )
    return materialize_as_table(
        with_primary_matches.select("doc", all_matches.alias("matches"))
    )


def _extract_matches(part: CredentialPattern) -> Column:
    """Return each match's value ``length``, ``span`` length and ``step``, the distance from the previous match's end to its own."""
    steps = regexp_extract_all("text", lit(rf"\G(?s:.*?)(?:{part.pattern})"), 0)
    values = regexp_extract_all("text", lit(part.pattern), 1)
    full_matches = (
        [regexp_extract_all("text", lit(part.pattern), 0).alias("whole")]
        if part.spans_match
        else []
    )
    source_fields = {
        "step": "step",
        "length": "value",
        "span": "whole" if part.spans_match else "value",
    }

    def to_match_struct(match: Column, ordinal: Column) -> Column:
        lengths = [
            length(match[source]).alias(name) for name, source in source_fields.items()
        ]
        return struct(
            lit(_SCAN_PATTERNS.index(part)).alias("part"),
            ordinal.alias("ordinal"),
            *lengths,
        )

    matches = transform(
        arrays_zip(steps.alias("step"), values.alias("value"), *full_matches),
        to_match_struct,
    )
    passes_prefilter = reduce(or_, map(col("text").contains, part.signs))
    return when(passes_prefilter & col("text").rlike(part.pattern), matches).otherwise(
        array()
    )


def _select_reportable_matches(scanned: DataFrame, max_gap: int) -> DataFrame:
    matches = _locate_matches(scanned)
    return matches.filter("is_strong").unionByName(_pair_weak_matches(matches, max_gap))


def _collect_spans(scanned: DataFrame, max_gap: int) -> DataFrame:
    reportable = _select_reportable_matches(scanned, max_gap).withColumn(
        "start", col("end") - col("span")
    )
    rank = array_position(lit(_KINDS), col("kind")).alias("rank")
    spans_by_doc = reportable.groupBy("doc").agg(
        collect_set(struct("start", rank, "end", "kind")).alias("found")
    )
    return spans_by_doc.selectExpr(
        "doc",
        "transform(sort_array(found), s -> struct(s.kind, s.start, s.`end`)) AS spans",
    )


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per match with its offsets and scope. Weak matches inside a strong match are dropped as redundant."""

    def get_pattern_attribute(name: str) -> Column:
        return lit([getattr(part, name) for part in _SCAN_PATTERNS])[col("part")]

    matches = scanned.select("doc", inline("matches")).distinct().repartition("doc")
    end = (
        F.sum("step")
        .over(Window.partitionBy("doc", "part").orderBy("ordinal"))
        .cast("int")
    )
    valid_matches = matches.withColumn("end", end).filter(
        col("length") >= get_pattern_attribute("min_length")
    )
    attributes = [
        get_pattern_attribute(name).alias(name)
        for name in ("kind", "is_secret", "is_strong")
    ]
    with_offsets = valid_matches.select(
        "doc", (col("end") - col("length")).alias("start"), "end", "span", *attributes
    )

    running_window = Window.partitionBy("doc").orderBy("start")
    scope = count_if(col("kind") == _SCOPE_DELIMITER.kind).over(running_window)
    max_strong_end = F.max(when(col("is_strong"), col("end")).otherwise(0)).over(
        running_window
    )
    with_scope = with_offsets.withColumns(
        {"scope": scope, "covered": max_strong_end}
    ).filter(col("kind") != _SCOPE_DELIMITER.kind)
    return with_scope.filter("is_strong OR `end` > covered").drop("covered")


def _pair_weak_matches(matches: DataFrame, max_gap: int) -> DataFrame:
    """Return the weak matches that pair with another match. The range join is binned by offset, with few matches per bin."""
    start_bin = f"start DIV {max_gap + 1}"
    end_bin = f"`end` DIV {max_gap + 1}"
    nearby_bins = expr(
        f"explode(array_distinct(array({start_bin} - 1, {start_bin}, {end_bin}, {end_bin} + 1)))"
    )
    weak = (
        matches.filter("NOT is_strong").withColumn("stretch", nearby_bins).alias("weak")
    )
    other = matches.withColumn(
        "stretch", expr(f"explode(array_distinct(array({start_bin}, {end_bin})))")
    ).alias("other")
    join_condition = expr(
        f"""
        weak.doc = other.doc AND weak.scope = other.scope AND weak.stretch = other.stretch
        AND weak.is_secret != other.is_secret
        AND greatest(other.start - weak.`end`, weak.start - other.`end`) BETWEEN 0 AND {max_gap}"""
    )
    return weak.join(other, join_condition, "left_semi").drop("stretch")
