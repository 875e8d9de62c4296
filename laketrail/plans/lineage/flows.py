"""Table lineage: A is a source of B if one application was granted a read of A and a write to B."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from laketrail.functions.events import (
    TABLE_KEY_COLUMNS,
    has_table,
    is_allowed,
    is_data_write,
    is_read,
)
from laketrail.functions.times import MICROSECOND, MINUTE, micros_between, moment
from laketrail.operators.graphs import DirectedEdges, page_rank, compute_hop_distances
from laketrail.operators.joins import Lookup, blocked_join, lookup_join
from laketrail.operators.overlaps import GroupEdges, find_cooccurring_pairs
from laketrail.operators.series import Series
from laketrail.plans.applications.accounting import FAILED_STATUSES
from laketrail.session import checkpoint_rows


def lineage_edges(events: DataFrame) -> DataFrame:
    """Return source-to-target edges with their application count and last write time, excluding self-loops."""
    reads, writes = _reads_and_writes(events)
    sources = reads.select("app_id", "table.*").toDF(
        "app_id", "source_db", "source_table"
    )
    targets = writes.select("app_id", "table.*", "last_write").toDF(
        "app_id", "target_db", "target_table", "last_write"
    )
    return (
        blocked_join(sources, targets, ["app_id"])
        .filter(
            (col("source_db") != col("target_db"))
            | (col("source_table") != col("target_table"))
        )
        .groupBy("source_db", "source_table", "target_db", "target_table")
        .agg(count("*").alias("app_count"), F.max("last_write").alias("last_write"))
    )


def co_access(events: DataFrame) -> DataFrame:
    """Return table pairs accessed together by at least two applications, with their Jaccard similarity."""
    app_tables = _granted_app_accesses(events).select("app_id", "table").distinct()
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        find_cooccurring_pairs(app_tables)
        .select("a.*", "b.*", "shared", col("shared") / union_size)
        .toDF("db_a", "table_a", "db_b", "table_b", "shared_apps", "jaccard")
    )


def downstream_tables(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """For each incident with a table, return that table and all downstream tables with their minimum hop counts.

    The search traverses the bipartite table-application graph, which avoids joining an
    application's reads to its writes.
    """
    tables, reads, writes = _encode_table_accesses(events)
    read_edges = DirectedEdges.store(reads.select("node", "app_id"))
    write_edges = DirectedEdges.store(writes)
    incident_tables = incidents.filter(has_table()).select(
        "incident_id", struct(*TABLE_KEY_COLUMNS).alias("table")
    )
    origins = incident_tables.join(tables, "table").select(
        "incident_id", col("node").alias("origin")
    )
    distances = compute_hop_distances(
        origins.select("origin").distinct(),
        lambda frontier: write_edges.follow(read_edges.follow(frontier).distinct()),
    )
    downstream = lookup_join(
        distances.filter("hops > 0"), origins, ["origin"], "inner"
    ).join(tables, "node")
    origin_tables = incident_tables.select("incident_id", "table.*", lit(0))
    return downstream.select("incident_id", "table.*", "hops").union(origin_tables)


def importance_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the reversed lineage graph, so a table's score derives from its dependents."""
    tables, reads, writes = _encode_table_accesses(events)
    upstream_edges = GroupEdges(writes, reads)
    degrees = checkpoint_rows(
        upstream_edges.degrees().toDF("node", "degree", "fed_tables")
    )
    scores = page_rank(
        degrees, upstream_edges.spread, iterations, damping
    ).withColumnRenamed("score", "importance")
    return (
        scores.join(degrees, "node")
        .join(tables, "node")
        .select("table.*", "fed_tables", "importance")
    )


def stale_tables(events: DataFrame) -> DataFrame:
    """Return tables with a direct source written after their own last write, along with the latest such source.

    Tables written by one large application share a source set, and each is as-of joined to that set's
    write times. This avoids joining the application's reads to its writes.
    """
    tables, reads, writes = _encode_table_accesses(events)
    upstream_edges = GroupEdges(writes, reads)
    is_timestamped_write = (
        has_table() & is_allowed() & is_data_write() & col("event_time").isNotNull()
    )
    last_writes = events.filter(is_timestamped_write).groupBy(
        struct(*TABLE_KEY_COLUMNS).alias("table")
    )
    last_writes = last_writes.agg(F.max("event_time").alias("last_write")).join(
        tables, "table"
    )
    last_write_lookup = Lookup.store(last_writes, ["node"])

    set_owners, set_members = upstream_edges.receiver_sets()
    targets = checkpoint_rows(
        last_write_lookup.join(set_owners.toDF("node", "set"), "inner")
    )
    sources = checkpoint_rows(
        last_write_lookup.join(set_members.toDF("set", "node"), "inner")
    )
    # Order by age so that sources newer than a target sort before it and the latest source is the minimum.
    age = micros_between(col("last_write"), moment("1970-01-01"))
    age_series = Series(["set"], "age", expr(f"age div {MINUTE // MICROSECOND}"))
    first_source = F.min(struct("age", "table", "last_write")).alias("first")
    points = age_series.points(
        sources.withColumn("age", age), count("*").alias("tied"), first_source
    )
    running_stats = age_series.running(
        points, count=(F.sum, col("tied")), newest=(F.min, col("first"))
    )
    newer_sources = running_stats.withColumn("newer", struct("count", "newest"))
    return (
        age_series.as_of(targets.withColumn("age", age - 1), newer_sources, "newer")
        .filter(col("newer").isNotNull())
        .groupBy("node", "table", "last_write")
        .agg(
            F.sum("newer.count").alias("newer_count"),
            F.min("newer.newest").alias("source"),
        )
        .join(upstream_edges.degrees(), "node")
        .selectExpr(
            "table.*",
            "last_write",
            "outgoing AS source_count",
            "newer_count",
            "source.table.db_name AS source_db",
            "source.table.table_name AS source_table",
            "source.last_write AS source_write",
        )
    )


def reads_after_failed_writes(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Return granted reads where the table's latest strictly earlier write came from another, failed application."""
    granted = events.filter(has_table() & is_allowed() & col("event_time").isNotNull())
    failed_apps = apps.filter(col("final_status").isin(*FAILED_STATUSES)).select(
        "app_id", lit(True).alias("failed")
    )
    writes = granted.filter(is_data_write()).select(
        *TABLE_KEY_COLUMNS, "event_time", "app_id", "doc_id"
    )
    write_struct = struct(
        col("app_id").alias("writer_app_id"),
        col("event_time").alias("written_at"),
        "failed",
    )
    # Shift writes forward by one microsecond so the as-of join only matches strictly earlier writes.
    latest_writes = checkpoint_rows(
        lookup_join(writes, failed_apps, ["app_id"])
        .groupBy(
            *TABLE_KEY_COLUMNS,
            (col("event_time") + lit(MICROSECOND)).alias("event_time"),
        )
        .agg(max_by(write_struct, "doc_id").alias("write"))
    )
    read_cols = ["doc_id", "event_time", "user_name", "app_id", *TABLE_KEY_COLUMNS]
    affected_tables = (
        latest_writes.filter("write.failed").select(*TABLE_KEY_COLUMNS).distinct()
    )
    reads = lookup_join(
        granted.filter(is_read()).select(read_cols),
        affected_tables,
        TABLE_KEY_COLUMNS,
        "left_semi",
    )
    return (
        Series.over_time(TABLE_KEY_COLUMNS, "event_time")
        .as_of(reads, latest_writes, "write", like=granted.filter(is_read()))
        .filter(
            col("write.failed") & ~col("app_id").eqNullSafe(col("write.writer_app_id"))
        )
        .select(*read_cols, "write.writer_app_id", "write.written_at")
    )


def _granted_app_accesses(events: DataFrame) -> DataFrame:
    granted = events.filter(has_table() & is_allowed() & col("app_id").isNotNull())
    return granted.withColumn("table", struct(*TABLE_KEY_COLUMNS))


def _reads_and_writes(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``(app_id, table)`` pairs for reads, and for writes with their ``last_write``."""
    is_write = is_data_write()
    accesses = checkpoint_rows(
        _granted_app_accesses(events)
        .filter(is_read() | is_write)
        .groupBy("app_id", "table", is_write.alias("writes"))
        .agg(F.max("event_time").alias("last_write"))
    )
    return accesses.filter(~col("writes")), accesses.filter("writes")


def _encode_table_accesses(events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the ``(table, node)`` ID mapping and the distinct ``(app_id, node)`` reads and writes.

    The encoding lets iterative algorithms shuffle integer IDs instead of table names.
    """
    reads, writes = _reads_and_writes(events)
    table_names = reads.union(writes).select("table").distinct()
    node_ids = Lookup.store(
        table_names.withColumn("node", monotonically_increasing_id()), ["table"]
    )
    return node_ids.rows, *(
        checkpoint_rows(node_ids.join(df, "inner").select("app_id", "node"))
        for df in (reads, writes)
    )
