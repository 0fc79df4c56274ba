"""Extract the main text of web pages by removing boilerplate that repeats across a host's pages.

A host's pages are concatenated into one token stream, and a suffix array counts the distinct pages that share each
long passage. A block covered by shared passages is boilerplate. In the page body, the passages must occur on nearly
all pages of the host, or nearly all pages with the same layout, because articles also get republished and quote
each other; elsewhere two pages suffice. If the bodies themselves are mostly alike, the host or layout mirrors one
article, which is not treated as a template. Comments and rotating adverts may not repeat at all, so the remaining
blocks are filtered by markup.

Large hosts are hash-partitioned into groups of bounded size, each with its own suffix array. Counts are summed per
passage and joined back to the groups, so the output does not depend on the number of groups. Pages are parsed and
shuffled once; every pass reuses that shuffle.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, regexp_extract, xxhash64

from tradeloom.functions import named
from tradeloom.llm.batches import make_batch_udf
from tradeloom.llm.columns import sanitize_utf8
from tradeloom.llm.html_blocks import BLOCKS_SCHEMA, page_blocks
from tradeloom.llm.page_group import BoilerplateRules, PageGroup
from tradeloom.operators.joins import join, lookup, union_all
from tradeloom.sources.scratch import materialize

# Approximate maximum number of pages and bytes of HTML per suffix array.
GROUP_PAGES = 128
GROUP_BYTES = 8 * 2**20
# Duplicates of a page go to the same group unless they would fill more than this fraction of it.
HOT_HOST_FRACTION = 0.125

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
_GROUP_KEYS = ["host", "part"]
_PAGE_HASH_EXPR = "xxhash64(id, url, content)"


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per page with its id, URL, ``text``, ``n_chars`` and ``n_removed_words`` (visible words only).

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space. A page that is
    null or has no main text yields an empty string. Pages without a host are treated as one host. Identical pages
    and duplicate rows count as one page, but each gets an output row. Other columns are ignored.
    """
    host = regexp_extract(lower(sanitize_utf8(url_column)), _HOST_PATTERN, 1)
    df = pages.select(
        *named(
            id=col(id_column),
            url=col(url_column),
            host=host,
            html=sanitize_utf8(html_column),
        )
    )
    groups = _HostGroups(df.withColumn("content", xxhash64("html")), rules)
    passage_counts = _count_passages_by_host(groups)
    template_surplus = groups.ask(
        PageGroup.body_balance, passage_counts, "layout bigint, surplus bigint"
    )
    is_mirrored = F.sum("surplus").over(Window.partitionBy("host", "layout")) > 0
    mirrors = (
        template_surplus.withColumn("mirrored", is_mirrored)
        .filter("mirrored")
        .drop("surplus")
    )

    def extract_texts(group: pa.Table, host_stats: pa.Table) -> pa.Table:
        return (
            PageGroup(group, host_stats, rules).texts() if len(group) else pa.table({})
        )

    output_schema = df.selectExpr(
        "id", "url", "'' AS text", "0L AS n_removed_words"
    ).schema
    return (
        groups.meet(union_all([passage_counts, mirrors]))
        .applyInArrow(extract_texts, output_schema)
        .select(
            col("id").alias(id_column),
            col("url").alias(url_column),
            *(
                "text",
                length("text").cast("bigint").alias("n_chars"),
                "n_removed_words",
            ),
        )
    )


class _HostGroups:
    """Parsed pages, hash-partitioned into groups keyed by ``host`` and ``part``."""

    def __init__(self, rows: DataFrame, rules: BoilerplateRules):
        load = f"greatest(count(*) / {GROUP_PAGES}, sum(octet_length(html)) / {GROUP_BYTES})"
        content_stats = materialize(
            rows.groupBy("host", "content").agg(
                *named(
                    copies="count(*)", load=load, first_lot=f"min({_PAGE_HASH_EXPR})"
                )
            )
        )
        hot_keys = materialize(
            content_stats.filter(f"copies > 1 AND load > {HOT_HOST_FRACTION}").drop(
                "copies", "load"
            )
        )
        host_sizes = content_stats.groupBy("host").agg(
            *named(groups="ceil(sum(load))", host_pages="count(*)")
        )
        self._rules = rules
        self._large_hosts = materialize(host_sizes.filter("groups > 1"))

        parse_udf = make_batch_udf(rows.sparkSession, page_blocks, BLOCKS_SCHEMA)
        parsed = rows.withColumn("blocks", parse_udf(col("html"))).drop("html")
        self._dealt = lookup(
            lookup(parsed, hot_keys, ["host", "content"]), self._large_hosts, ["host"]
        ).selectExpr(
            "* EXCEPT (first_lot, groups)",
            f"pmod(if(first_lot IS NULL, content, {_PAGE_HASH_EXPR}), coalesce(groups, 1)) AS part",
            f"first_lot IS NULL OR first_lot = {_PAGE_HASH_EXPR} AS counted",
        )

    def of_hosts(self, hosts: DataFrame | None = None) -> DataFrame:
        """Return one row per group of each large host, inner-joined with ``hosts`` if given."""
        selected = (
            self._large_hosts
            if hosts is None
            else join(self._large_hosts, hosts, ["host"], hot_keys=False)
        )
        return selected.selectExpr(
            "* EXCEPT (groups, host_pages)", "explode(sequence(0L, groups - 1)) AS part"
        )

    def meet(self, stats_df: DataFrame):
        """Cogroup the pages with ``stats_df`` by host and part."""
        return (
            self._dealt.toDF(*self._dealt.columns)
            .groupBy(*_GROUP_KEYS)
            .cogroup(stats_df.groupBy(*_GROUP_KEYS))
        )

    def ask(
        self, func: Callable[[PageGroup], dict], stats_df: DataFrame, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each group of a large host, returning host, part and the columns in ``schema``."""
        rules = self._rules

        def apply_to_group(group: pa.Table, host_stats: pa.Table) -> pa.Table:
            if group["host_pages"].null_count == len(group):
                return pa.table({})
            result = pa.table(func(PageGroup(group, host_stats, rules)))
            keys = group.select(_GROUP_KEYS).take(np.zeros(len(result), np.int64))
            return pa.table(
                [*keys.columns, *result.columns], [*_GROUP_KEYS, *result.column_names]
            )

        return self.meet(stats_df).applyInArrow(
            apply_to_group, f"host string, part bigint, {schema}"
        )


def _count_passages_by_host(groups: _HostGroups) -> DataFrame:
    """Return the host-wide page count (``total``) of each repeated ``passage``, for every group that emits it.

    Passages too rare to be part of a template have no effect on pages with article markup, so they are only
    counted for hosts that have an unmarked page.
    """
    markup = groups.ask(PageGroup.markup, groups.of_hosts(), "unmarked boolean")
    unmarked = groups.of_hosts(markup.filter("unmarked").select("host").distinct())
    # Both sides of the join read this shuffle in full and unfiltered, so Spark computes the passage counts only once.
    counts = groups.ask(
        PageGroup.passage_counts, unmarked, "passage bigint, pages bigint"
    ).repartition(*_GROUP_KEYS)
    totals = counts.groupBy("host", "passage").agg(*named(total="sum(pages)"))
    return join(counts, totals.filter("total > 1"), ["passage", "host"], null_safe=True)
