"""Extract the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

1. A token's *occurrence vector* holds its count on each page of its host. Frequent tokens with equal
   vectors form an *equivalence class*: they are generated by the same part of the template. Vectors are
   compared by an XOR of hashes, which supports partial aggregation, so no task has to hold all of a host's pages.
2. Classes are validated on every page for consistent ordering and nesting. The valid classes form the template,
   and their text is treated as constant.
3. The remaining text fills the template's *slots*. Each slot is weighted by how much variable text it holds across
   the host, and those containing the article are extracted. A page without a template is weighted from its own text.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    collect_list,
    count,
    expr,
    flatten,
    isnotnull,
    lit,
    lower,
    map_from_entries,
    mode,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fluebook.llm.batches import extend_schema, map_batches, map_texts, batch_to_dicts
from fluebook.llm.html_outline import TEXT, PageParser
from fluebook.llm.html_slots import (
    Template,
    find_article_blocks,
    measure_slots,
    infer_class_nesting,
)
from fluebook.llm.words import splitmix64_mix
from fluebook.operators.joins import lookup_join, union_by_name
from fluebook.operators.lineage import materialize_as_table

_TOKEN_COLUMNS = ("tokens", "bits", "n_chars", "n_linked")
_OUTLINE_SCHEMA = "tokens array<long>, bits array<int>, n_chars array<int>, n_linked array<int>, texts array<string>"
_HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#\s]*)"
_PAGES_PER_BATCH = 500


@dataclass(frozen=True)
class TemplateRules:
    """Minimum support thresholds for template inference.

    A class must occur on at least ``min_pages`` pages and ``min_share`` of its host's pages. This limits a
    template's size to ``1 / min_share`` times the token count of an average page.
    """

    min_pages: int = 3
    min_share: float = 0.2


DEFAULT_RULES = TemplateRules()


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each ``(page_id, url, html)`` row.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    by a blank line. Null html yields empty text. Pages without a host are processed without a template.
    Duplicate rows and null ids are preserved in the output, but pages are deduplicated for template inference.
    Pages are never truncated by length or depth; each takes linear time and up to 100 times its size in memory.
    """
    parsed_pages = parse_pages(pages)
    templates = infer_templates(parsed_pages, rules).drop("classes")

    def extract_article(page: dict) -> Iterator[tuple]:
        template = Template(
            set(page["constant"]), page["shares"], page["lengths"], set(page["stock"])
        )
        article_texts = [
            page["texts"][index] for index in find_article_blocks(page, template)
        ]
        yield page["page_id"], page["url"], "\n\n".join(article_texts)

    schema = extend_schema(parsed_pages.select("page_id", "url"), "text string")
    return _map_pages(
        lookup_join(parsed_pages, templates, ["host"], "left"), extract_article, schema
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse and materialize pages as ``page_id``, ``url``, ``host``, tokens, ``digest`` and a unique ``number``."""

    def parse_batch(htmls: pa.Array) -> Iterable:
        return zip(*map(PageParser().outline, htmls.to_pylist()), strict=True)

    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    pages_with_host = pages.select("page_id", "url", host.alias("host"), "html")
    parsed_pages = map_texts(
        pages_with_host,
        parse_batch,
        _OUTLINE_SCHEMA,
        ("page_id", "url", "host"),
        "html",
    )
    id_columns = {
        "digest": xxhash64("host", *_TOKEN_COLUMNS),
        "number": monotonically_increasing_id(),
    }
    return materialize_as_table(parsed_pages.withColumns(id_columns))


def infer_templates(
    parsed_pages: DataFrame, rules: TemplateRules = DEFAULT_RULES
) -> DataFrame:
    """Infer templates from deduplicated pages, returning one row for each ``host`` that has one.

    ``classes`` lists the host's valid classes, each with its ``parent`` class. ``constant`` holds their text tokens.
    Their elements are the slots, described by ``shares``, ``lengths`` and ``stock`` as in :class:`Template`.
    """
    duplicates = (
        parsed_pages.groupBy("digest")
        .agg(F.min("number").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    training_pages = lookup_join(
        parsed_pages.filter("host IS NOT NULL"), duplicates, ["digest"], "left"
    )
    training_pages = training_pages.filter("nvl(number = first, true)").select(
        "host", "digest", *_TOKEN_COLUMNS
    )
    classes = _filter_valid_classes(
        training_pages, find_equivalence_classes(training_pages, rules)
    )

    def collect_slot_map(column_name: str) -> Column:
        return map_from_entries(
            _collect_list_if(isnotnull("slot"), struct("slot", column_name))
        ).alias(f"{column_name}s")

    return (
        union_by_name([classes, _compute_slot_stats(training_pages, classes)])
        .groupBy("host")
        .agg(
            _collect_list_if(
                isnotnull("class_id"),
                struct("class_id", "parent", "n_pages", "members"),
            ).alias("classes"),
            flatten(collect_list("texts")).alias("constant"),
            collect_slot_map("share"),
            collect_slot_map("length"),
            _collect_list_if(col("is_stock"), col("slot")).alias("stock"),
        )
    )


def find_equivalence_classes(
    training_pages: DataFrame, rules: TemplateRules = DEFAULT_RULES
) -> DataFrame:
    """Return the frequent equivalence classes that contain markup.

    Text-only classes are dropped, since text that recurs without markup is quoted content rather than template output.
    """

    def hash_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            page_indices = batch["tokens"].value_parent_indices()
            is_text = batch["bits"].flatten().to_numpy() & TEXT > 0
            tokens = pa.table(
                {
                    "row": page_indices,
                    "token": batch["tokens"].flatten(),
                    "is_text": is_text,
                }
            )
            token_counts = tokens.group_by(
                tokens.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            rows, token, is_text, counts = (
                column.to_numpy() for column in token_counts.columns
            )
            hashes = splitmix64_mix(
                (batch["digest"].to_numpy()[rows] + counts).view(np.uint64)
            ).view(np.int64)
            yield [batch["host"].take(rows), token, is_text, hashes]

    pages = training_pages.select("host", "digest", "tokens", "bits")
    count_hashes = map_batches(
        pages, hash_token_counts, "host string, token long, is_text boolean, term long"
    )
    vectors = count_hashes.groupBy("host", "token", "is_text").agg(
        bit_xor("term").alias("class_id"), count("*").alias("n_pages")
    )
    with_host_counts = lookup_join(
        vectors.filter(col("n_pages") >= rules.min_pages),
        training_pages.groupBy("host").count(),
        ["host"],
    )
    frequent_tokens = with_host_counts.filter(
        col("n_pages") >= rules.min_share * col("count")
    )
    classes = frequent_tokens.groupBy("host", "class_id", "n_pages").agg(
        collect_list("token").alias("members"),
        _collect_list_if(col("is_text"), col("token")).alias("texts"),
    )
    return materialize_as_table(classes.filter("size(members) > size(texts)"))


def _filter_valid_classes(training_pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep classes that are properly nested and identically ordered on every page, adding the most common ``parent``."""

    def validate_page(page: dict) -> Iterator[tuple]:
        for class_id, nesting in infer_class_nesting(
            page["tokens"], page["class_of"], set(page["constant"])
        ).items():
            yield page["host"], class_id, nesting and hash(
                nesting[0]
            ), nesting and nesting[1]

    pages = lookup_join(
        training_pages.select("host", "tokens"),
        _group_classes_by_host(classes),
        ["host"],
    )
    page_results = _map_pages(
        pages, validate_page, "host string, class_id long, ordering long, parent long"
    )
    class_validity = page_results.groupBy("host", "class_id").agg(
        expr(
            "count(ordering) = count(*) AND min(ordering) = max(ordering) AS is_valid"
        ),
        mode("parent", deterministic=True).alias("parent"),
    )
    return materialize_as_table(
        classes.join(
            class_validity.filter("is_valid").drop("is_valid"), ["host", "class_id"]
        )
    )


def _compute_slot_stats(training_pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute each slot's mean ``share``, mean ``length`` and ``is_stock`` flag over the pages that populate it."""

    def measure_page(page: dict) -> Iterator[tuple]:
        slots = measure_slots(page, set(page["constant"]))
        return (
            (page["host"], *stats) for stats in slots if stats[0] in page["class_of"]
        )

    pages = lookup_join(training_pages, _group_classes_by_host(classes), ["host"])
    page_slot_stats = _map_pages(
        pages,
        measure_page,
        "host string, slot long, share double, length long, content long",
    )
    # Sum shares as integer millionths so that the mean does not depend on row order.
    return page_slot_stats.groupBy("host", "slot").agg(
        expr("avg(bigint(share * 1e6)) / 1e6 AS share"),
        avg("length").alias("length"),
        expr("2 * (count(content) - count(DISTINCT content)) > count(*) AS is_stock"),
    )


def _group_classes_by_host(classes: DataFrame) -> DataFrame:
    entries = (
        "flatten(collect_list(transform(members, token -> struct(token, class_id))))"
    )
    return classes.groupBy("host").agg(
        expr(f"map_from_entries({entries}) AS class_of"),
        flatten(collect_list("texts")).alias("constant"),
    )


def _collect_list_if(condition: Column, value: Column) -> Column:
    return collect_list(when(condition, value))


def _map_pages(
    pages: DataFrame,
    page_fn: Callable[[dict], Iterable[tuple]],
    schema: str | StructType,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                if rows := [
                    row
                    for page in batch_to_dicts(batch.slice(start, _PAGES_PER_BATCH))
                    for row in page_fn(page)
                ]:
                    yield zip(*rows, strict=True)

    return map_batches(pages, process_batches, schema)
