"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of each host.

Each task learns partial wrappers from its input partition, and these are merged in two stages. Inference therefore
shuffles no HTML, and a heavily skewed host adds no extra work per task. Each page is then matched against its host's
wrapper, whose slots identify where long text varies between pages.

A wrapper can be larger than a page, so it is never joined onto every row. Wrappers are broadcast if their measured size
is small enough. Otherwise pages are partitioned and sorted by host, with the wrapper row first in each group.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.arrays import limit_arrow_batch_size, make_text_udf
from playlens.llm.documents import temp_column_name
from playlens.llm.layout import extract_article
from playlens.llm.markup import PageParser
from playlens.llm.wrappers import WrapperNode, generalize, prune
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.session import get_task_count
from playlens.sources.schemas import require_columns
from playlens.sources.scratch import materialize

# A task flushes a partial wrapper once it exceeds the current page by this many nodes. Final wrappers above this size
# are pruned of nodes that occurred only once. Pruning cannot happen earlier, as any node may recur in another task.
MAX_WRAPPER_PARTS = 1000

_MERGE_TASKS_PER_HOST = 32
_HOSTS_PER_BATCH = 200
_SPLITS_PER_TASK = 8
_SIZE_CHECK_INTERVAL_PAGES = 16
_WRAPPER_SCHEMA = f"host string, wrapper string, {WEIGHT_COLUMN} bigint"


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace a ``text`` column with the article extracted from each row's ``url`` and ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace is collapsed, and text blocks are joined with a space in page order.
    ``wrappers`` may be the stored result of ``infer_wrappers`` on an earlier crawl.

    Null HTML, or HTML without an article, yields an empty string. Pages are never truncated. A page with no host, or
    whose host has no wrapper, is used as its own wrapper. Duplicate rows are preserved.
    """
    require_columns(pages.columns, ["url", "html"], "pages")
    limit_arrow_batch_size()
    wrapper_lookup = LookupTable.store(
        infer_wrappers(pages) if wrappers is None else wrappers, "host"
    )
    if not wrapper_lookup.fits_broadcast(["wrapper"]):
        return _extract_by_host(pages, wrapper_lookup.rows)
    broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(
        dict(wrapper_lookup.rows.select("host", "wrapper").collect())
    )
    extract_udf = make_text_udf(
        lambda html, hosts: _extract_articles(html, hosts, broadcast_wrappers.value),
        "string",
    )
    return pages.withColumn("text", extract_udf("html", parse_host(F.col("url"))))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host``, as JSON for ``WrapperNode.from_list``, along with the host's page count."""
    samples = pages.select(parse_host(F.col("url")).alias("host"), "html").dropna()
    wrappers = samples.mapInArrow(_learn_partial_wrappers, _WRAPPER_SCHEMA)
    salt = F.pmod(F.hash("wrapper"), F.lit(_MERGE_TASKS_PER_HOST))
    for keys, merge in (
        (["host", salt], _merge_wrappers),
        (["host"], _finalize_wrappers),
    ):
        wrappers = (
            wrappers.repartition(*keys)
            .sortWithinPartitions("host", "wrapper")
            .mapInArrow(merge, _WRAPPER_SCHEMA)
        )
    return wrappers


def parse_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
        ),
        F.lit(""),
    )


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.select(columns).columns)
    )


def _serialize_wrappers(wrappers: dict[str, WrapperNode]) -> pa.RecordBatch:
    serialized = [
        json.dumps(wrapper.to_list(), separators=(",", ":"))
        for wrapper in wrappers.values()
    ]
    return pa.record_batch(
        {
            "host": list(wrappers),
            "wrapper": serialized,
            WEIGHT_COLUMN: [wrapper.pages for wrapper in wrappers.values()],
        }
    )


def _generalize_by_host(
    samples: Iterable[tuple[str, WrapperNode]], may_split: bool = False
) -> Iterator[dict[str, WrapperNode]]:
    """Merge samples into per-host wrappers in bounded batches. Sorted input yields each host once, unless ``may_split``."""
    wrappers: dict[str, WrapperNode] = {}
    for host, sample in samples:
        if host not in wrappers and len(wrappers) >= _HOSTS_PER_BATCH:
            yield wrappers
            wrappers = {}
        should_check_size = (
            may_split
            and host in wrappers
            and wrappers[host].pages % _SIZE_CHECK_INTERVAL_PAGES == 0
        )
        if (
            should_check_size
            and wrappers[host].n_parts() > sample.n_parts() + MAX_WRAPPER_PARTS
        ):
            yield {host: wrappers.pop(host)}
        if (wrapper := wrappers.setdefault(host, sample)) is not sample:
            generalize(wrapper, sample)
    if wrappers:
        yield wrappers


def _learn_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parser = PageParser()
    pages = (
        (host, parser.read(html).root)
        for host, html in _iter_rows(batches, "host", "html")
    )
    return map(_serialize_wrappers, _generalize_by_host(pages, may_split=True))


def _deserialize_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, WrapperNode]]:
    return (
        (host, WrapperNode.from_list(json.loads(wrapper_json)))
        for host, wrapper_json in _iter_rows(batches, "host", "wrapper")
    )


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_serialize_wrappers, _generalize_by_host(_deserialize_wrappers(batches)))


def _finalize_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for wrappers in _generalize_by_host(_deserialize_wrappers(batches)):
        for wrapper in wrappers.values():
            prune(wrapper, MAX_WRAPPER_PARTS)
        yield _serialize_wrappers(wrappers)


def _extract_by_host(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text one batch at a time by co-partitioning pages with their wrapper. Skewed hosts are salted."""
    host_col, salt_col, wrapper_col, n_salts_col = (
        temp_column_name() for _ in range(4)
    )
    output_template = pages.withColumn("text", F.lit(None).cast("string"))
    # mapInArrow interprets a dot in a column name as a nested field.
    safe_names = {
        name: temp_column_name()
        for name in output_template.columns
        if name not in ("url", "html", "text")
    }
    keyed_pages = output_template.withColumnsRenamed(safe_names).withColumn(
        host_col, F.coalesce(parse_host(F.col("url")), F.lit(""))
    )
    # Only hosts larger than one split are broadcast, so their number is bounded by the number of splits.
    pages_per_split = (
        pages.count() // (_SPLITS_PER_TASK * get_task_count(pages.sparkSession)) + 1
    )
    salt_counts = keyed_pages.groupBy(host_col).agg(
        F.ceil(F.count("*") / pages_per_split).alias(n_salts_col)
    )
    skewed_hosts = F.broadcast(materialize(salt_counts.filter(F.col(n_salts_col) > 1)))
    n_salts = F.coalesce(n_salts_col, F.lit(1))

    wrapper_rows = (
        wrappers.select("host", "wrapper")
        .toDF(host_col, wrapper_col)
        .join(skewed_hosts, host_col, "left")
    )
    wrapper_rows = wrapper_rows.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    rows = keyed_pages.join(skewed_hosts, host_col, "left").withColumn(
        salt_col, F.pmod(F.xxhash64("url", "html"), n_salts)
    )
    rows = rows.unionByName(wrapper_rows, allowMissingColumns=True).drop(n_salts_col)
    output_schema = rows.drop(host_col, salt_col, wrapper_col).schema

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        host_wrappers = {}
        for batch in batches:
            # Carry over the last wrapper, since its pages may span a batch boundary.
            host_wrappers = dict(
                [
                    *list(host_wrappers.items())[-1:],
                    *_iter_rows(
                        [batch.filter(batch[wrapper_col].is_valid())],
                        host_col,
                        wrapper_col,
                    ),
                ]
            )
            page_rows = batch.filter(batch[wrapper_col].is_null())
            texts = _extract_articles(
                page_rows["html"], page_rows[host_col], host_wrappers
            ).cast(page_rows["text"].type)
            yield page_rows.select(output_schema.names).set_column(
                output_schema.names.index("text"), "text", texts
            )

    sorted_rows = rows.repartition(host_col, salt_col).sortWithinPartitions(
        host_col, salt_col, F.isnull(wrapper_col)
    )
    return sorted_rows.mapInArrow(extract_partition, output_schema).toDF(
        *output_template.columns
    )


def _extract_articles(
    pages: pa.Array, hosts: pa.Array, wrappers: Mapping[str, str]
) -> pa.Array:
    """Extract each page's article. Pages are grouped by host so that only one wrapper is deserialized at a time."""
    parser = PageParser()
    texts = [""] * len(pages)
    indices_by_host = defaultdict(list)
    for index, host in enumerate(hosts.to_pylist()):
        indices_by_host[host].append(index)
    for host, indices in indices_by_host.items():
        wrapper = (
            WrapperNode.from_list(json.loads(wrappers[host]))
            if host in wrappers
            else None
        )
        for index in indices:
            texts[index] = extract_article(
                parser.read(pages[index].as_py() or ""), wrapper
            )
    return pa.array(texts, pa.string())
