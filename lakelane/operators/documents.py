"""Movie landings: JSON array scan, versions, ids, mapping, rejects, upserts.

A landing is one row ``(batch_id, object_key, landed_at, body)`` whose body is
a JSON array; element ``i`` (from 1) is document ``i`` of that file. Bodies
are parsed into Variant once per plan and exploded with their positions, so
a large file is split into element rows right after the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelane.functions import mapping as M
from lakelane.operators.ordering import running_offsets

ARRIVAL_ORDER = ("landed_at", "batch_id")
DOCUMENT_COLUMNS = ("_id", "title", "year", "genre", "director", "rating", "description", "_source")


def parsed_array(body: str | Column = "body") -> Column:
    """The body as an array of Variant elements; NULL when it is not a JSON array.

    Elements are parsed one by one, so Variant's size limit holds for each of
    them and not for the whole body.
    """
    col = F.col(body) if isinstance(body, str) else body
    return F.when(col.rlike(r"^\s*\["), F.from_json(col, "array<variant>"))


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the last of a JSON object's equal keys count; by default its whole body would be lost."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def element_count(body: str | Column = "body") -> Column:
    """Number of elements of the body's array, 0 when it is not a JSON array."""
    arr = parsed_array(body)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")


def elements(landings: DataFrame, keep: tuple[str, ...] = ("batch_id", "object_key")) -> DataFrame:
    """One row per array element: ``keep`` columns, 1-based ``position`` and Variant ``element``.

    Bodies that are not JSON arrays give no rows.
    """
    exploded = allow_repeated_keys(landings).select(*keep, F.posexplode(parsed_array("body")).alias("_pos", "element"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "element")


def json_array_scan(landings: DataFrame) -> DataFrame:
    """Elements of every landing as JSON text, with their positions."""
    return elements(landings).select(
        "batch_id", "object_key", "position", F.to_json("element").alias("element")
    )


def map_elements(df: DataFrame, element: str = "element") -> DataFrame:
    """Add the typed fields and ``error``/``rejected`` for each Variant element."""
    return M.map_fields(df, element).withColumn("rejected", F.col("error").isNotNull())


def apply_mapping(landings: DataFrame) -> DataFrame:
    """Every element of every landing, typed or marked rejected."""
    return map_elements(elements(landings)).select(
        "batch_id", "position", "rejected", *M.MAPPED_FIELDS
    )


def latest_landings(landings: DataFrame) -> DataFrame:
    """``(object_key, batch_id, landed_at)`` of the current landing of each key.

    The current landing is the one with the largest ``(landed_at, batch_id)``.
    ``max`` over a struct aggregates map-side, so a key that lands very often
    does not gather its landings (or their bodies) in one task.
    """
    latest = landings.groupBy("object_key").agg(F.max(F.struct(*ARRIVAL_ORDER)).alias("_m"))
    return latest.select(
        "object_key", F.col("_m.batch_id").alias("batch_id"), F.col("_m.landed_at").alias("landed_at")
    )


def current_landings(landings: DataFrame) -> DataFrame:
    """The landings that are current for their object key, bodies included."""
    ids = latest_landings(landings).select("batch_id")
    return landings.join(ids, "batch_id", "left_semi")


def landing_counts(current: DataFrame) -> DataFrame:
    """One row per landing: ``batch_id``, ``object_key``, element count ``_n``
    and ``is_array`` (false when the body is not a JSON array)."""
    arr = parsed_array("body")
    return allow_repeated_keys(current).select(
        "batch_id",
        "object_key",
        F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint").alias("_n"),
        arr.isNotNull().alias("is_array"),
    )


def numbered_elements(current: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Elements of current landings with ``_id``.

    Keys are ordered by ``object_key`` (byte order); an element's id is the
    number of elements of all earlier keys plus its position, so rejected
    elements use up their ids and ids run from 1 without gaps. Per-landing
    offsets come from a running total over ``counts`` (see
    :func:`landing_counts`; computed here when not given) and are joined to the
    landings, one row each, before these are split into elements.
    """
    counts = landing_counts(current) if counts is None else counts
    offsets = running_offsets(counts.select("batch_id", "object_key", "_n"), ["object_key"], "_n", out="_offset")
    offsets = offsets.select("batch_id", "_offset")
    return elements(current.join(offsets, "batch_id"), keep=("batch_id", "object_key", "_offset")).select(
        (F.col("_offset") + F.col("position")).cast("bigint").alias("_id"),
        "batch_id",
        "object_key",
        "position",
        "element",
    )


def assign_ids(landings: DataFrame) -> DataFrame:
    return numbered_elements(current_landings(landings)).select("_id", "object_key", "position")


def mapped_current(landings: DataFrame, already_current: bool = False, counts: DataFrame | None = None) -> DataFrame:
    """Numbered, typed elements of the current landings, rejected ones included.

    Columns: ``_id``, ``batch_id``, ``object_key``, ``position``, ``rejected``,
    ``error``, the typed fields, ``_source`` (element JSON) and ``label``
    (title when it is a string, else ``Unknown``). No Variant column is kept,
    so the frame can be checkpointed or written as is.
    """
    current = landings if already_current else current_landings(landings)
    return typed_elements(numbered_elements(current, counts), "_id")


def dealt_out(landings: DataFrame) -> DataFrame:
    """Landings in parts of even size: parsing a body takes far longer than moving it, and files hold very many."""
    parts = max(3 * landings.sparkSession.sparkContext.defaultParallelism, landings.count() // 64)
    return landings.repartition(parts, "batch_id")


def typed_elements(elements: DataFrame, *keep: str) -> DataFrame:
    """Typed fields, error, JSON text and label of every element, with the landing and position it came from."""
    return map_elements(elements).select(
        *keep,
        "batch_id",
        "object_key",
        "position",
        "rejected",
        "error",
        *M.MAPPED_FIELDS,
        F.to_json("element").alias("_source"),
        M.reject_label(F.col("element")).alias("label"),
    )


def documents_of(mapped: DataFrame) -> DataFrame:
    """The published documents: mapped elements with ``_id`` and ``_source`` JSON."""
    return mapped.filter(~F.col("rejected")).select(*DOCUMENT_COLUMNS)


def document_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents that were added, changed or removed between two loads.

    A document is known by ``(object_key, position)``, as its ``_id`` can move
    when other files land. Only mapped fields count as changes; NULL equals NULL.
    """
    fields = F.struct(*M.MAPPED_FIELDS)
    key = ["object_key", "position"]
    old = before.select(*key, F.col("_id").alias("id_before"), fields.alias("_old"))
    new = after.select(*key, F.col("_id").alias("id_after"), fields.alias("_new"))
    change = (
        F.when(F.col("id_before").isNull(), "added")
        .when(F.col("id_after").isNull(), "removed")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
    )
    both = old.join(new, key, "full").withColumn("change", change).filter(F.col("change").isNotNull())
    return both.select(*key, "change", "id_before", "id_after")


def rejects_of(mapped: DataFrame) -> DataFrame:
    """Rejected elements: ``_id``, label (title or Unknown), reason and ``_source``."""
    return mapped.filter(F.col("rejected")).select("_id", "label", "error", "_source")


def load_counts(mapped: DataFrame) -> DataFrame:
    """One row: elements read, loaded and rejected."""
    return mapped.agg(
        F.count(F.lit(1)).alias("documents_read"),
        F.count_if(~F.col("rejected")).cast("bigint").alias("documents_loaded"),
        F.count_if(F.col("rejected")).cast("bigint").alias("errors"),
    )


def batch_load_report(landings: DataFrame) -> DataFrame:
    """Per landing: elements held, mapped and rejected (all landings, current or not)."""
    per_batch = (
        map_elements(elements(landings, keep=("batch_id",)))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("documents_read"),
            F.count_if(~F.col("rejected")).cast("bigint").alias("documents_loaded"),
            F.count_if(F.col("rejected")).cast("bigint").alias("errors"),
        )
    )
    return (
        landings.select("batch_id", "object_key")
        .join(per_batch, "batch_id", "left")
        .select(
            "batch_id",
            "object_key",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("documents_read", "documents_loaded", "errors")],
        )
    )


def document_versions(landings: DataFrame) -> DataFrame:
    """Per object key: number of landings, the current landing and its element count."""
    summary = landings.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("landings"),
        F.max(F.struct(*ARRIVAL_ORDER)).alias("_m"),
    )
    current = summary.select(
        "object_key",
        "landings",
        F.col("_m.batch_id").alias("current_batch_id"),
        F.col("_m.landed_at").alias("current_landed_at"),
    )
    sizes = allow_repeated_keys(current_landings(landings)).select("batch_id", element_count("body").alias("elements"))
    return current.join(sizes, current.current_batch_id == sizes.batch_id, "left").select(
        "object_key",
        "landings",
        "current_batch_id",
        "current_landed_at",
        F.coalesce("elements", F.lit(0)).cast("bigint").alias("elements"),
    )


def latest_documents(mapped: DataFrame) -> DataFrame:
    """Upsert by ``(object_key, position)``: the latest mapped element wins.

    ``mapped`` holds typed elements with ``landed_at`` and ``batch_id``.
    Rejected elements are skipped, so they leave earlier documents in place,
    and positions missing from a later, shorter landing keep their documents.
    ``max_by`` aggregates map-side per identity.
    """
    payload = F.struct("batch_id", *M.MAPPED_FIELDS, F.col("element_json").alias("_source"))
    order = F.struct(*ARRIVAL_ORDER)
    ok = mapped.filter(~F.col("rejected")).withColumn("element_json", F.to_json("element"))
    best = ok.groupBy("object_key", "position").agg(F.max_by(payload, order).alias("_d"), F.max(order).alias("_at"))
    return best.select(
        "object_key",
        "position",
        F.col("_at.landed_at").alias("landed_at"),
        F.col("_d.batch_id").alias("batch_id"),
        *[F.col(f"_d.{f}").alias(f) for f in M.MAPPED_FIELDS],
        F.col("_d._source").alias("_source"),
    )


def upsert_documents(landings: DataFrame) -> DataFrame:
    """Apply all landings in arrival order; one row per identity holding a document."""
    mapped = map_elements(elements(landings, keep=("batch_id", "object_key", "landed_at")))
    return latest_documents(mapped).select("object_key", "position", "batch_id", *M.MAPPED_FIELDS)
