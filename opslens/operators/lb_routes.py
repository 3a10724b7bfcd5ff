"""High-cardinality URI analysis: heavy hitter detection and route template inference."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from opslens.functions.lists import holds
from opslens.functions.web import is_client_error, is_server_error, uri_path
from opslens.operators.joins import lookup_join
from opslens.operators.traffic import drop_probe_traffic
from opslens.workspace import ScratchSpace

ID, NAME = "{id}", "{name}"

# Matches a number, or a UUID or other long hexadecimal token containing at least one digit.
_ID_STEM = r"^(?:\d+|(?=\D*\d)[-\p{XDigit}]{8,})\z"
_EXTENSION = r"(?<=.)\.[A-Za-z][A-Za-z0-9]{0,4}\z"

_COUNTS = ("requests", "paths", "client_errors", "server_errors")


def approx_heavy_uris(log: DataFrame, share: float = 0.002) -> DataFrame:
    """Find URIs with at least ``share`` of non-probe requests, without grouping by every URI.

    The first pass builds a Misra-Gries summary of ``2 / share`` candidates, which has no false
    negatives. The second pass counts those candidates, so the reported counts are exact.
    """
    if not 0.0002 <= share <= 1:
        raise ValueError(f"the share must be from 0.0002 to 1, not {share}")
    uris = drop_probe_traffic(log).select("uri")
    summary = uris.freqItems(["uri"], share / 2).toDF("candidates")
    candidates = summary.select(explode("candidates").alias("candidate"))
    uri = col("uri")
    requests = col("requests_estimate")
    return (
        uris.join(broadcast(candidates), uri == col("candidate"), "left")
        .groupBy(col("candidate").alias("uri"))
        .agg(count("*").alias("requests_estimate"))
        .withColumn("total_requests", F.sum(requests).over(Window.partitionBy()))
        .where(uri.isNotNull() & (requests / col("total_requests") >= share))
    )


def infer_path_templates(
    log: DataFrame, min_variants: int = 20, static_root_share: float = 0.01
) -> DataFrame:
    """Learn route templates such as ``/api/v1/orders/{id}`` and total the real traffic of each.

    A segment that looks like an id becomes ``{id}``. Names are learned: a place in a route becomes
    ``{name}`` where at least ``min_variants`` different segments fill it. The first pass asks that
    of routes that are otherwise equal, which is the strongest evidence. Later passes ask it of
    routes that are equal up to that place and equally deep, and go on until nothing changes,
    since merged routes pool their evidence. Each pass works on the templates of the one before.

    File extensions are kept. So is a first segment with ``landmark_share`` of all requests, which
    leaves ``/search`` standing beside ``/{name}``.
    """
    paths = (
        drop_probe_traffic(log)
        .groupBy(uri_path("uri").alias("example_path"))
        .agg(
            count("*").alias("requests"),
            lit(1).alias("paths"),
            count_if(is_client_error("lb_status")).alias("client_errors"),
            count_if(is_server_error("lb_status")).alias("server_errors"),
        )
    )
    segments = transform(
        split(regexp_replace("example_path", "/{2,}", "/"), "/"), _mask_id
    )
    id_masked_routes = _merged(
        paths.withColumns({"segments": segments, "changed": lit(False)})
    )
    with ScratchSpace() as scratch:
        routes, (total_requests,) = scratch.store_measuring(
            id_masked_routes, F.sum("requests")
        )
        static_root_threshold = static_root_share * (total_requests or 0)
        routes = scratch.store(
            _mask_names(routes, min_variants, static_root_threshold, same_tail=True)
        )
        changed = True
        while changed:
            previous_routes = routes
            masked_routes = _mask_names(
                previous_routes, min_variants, static_root_threshold, same_tail=False
            )
            routes, (changed,) = scratch.store_measuring(
                masked_routes, count_if("changed")
            )
            scratch.release(previous_routes)
        scratch.keep(routes)
    templates = routes.select(
        array_join("segments", "/").alias("path_template"), *_COUNTS, "example_path"
    )
    return templates.orderBy(desc("requests"), "path_template")


def _mask_names(
    routes: DataFrame, min_variants: int, static_root_threshold: float, same_tail: bool
) -> DataFrame:
    """Run one pass of replacing high-cardinality path segments with ``{name}``.

    Segments are grouped by ``slot``: the path prefix, the file extension, and either the path
    suffix (if ``same_tail``) or the route depth.
    """
    position = col("place")
    segment = col("segment")
    depth = size("segments")
    slot_key = struct(
        F.slice("segments", 1, position).alias("head"),
        regexp_extract(segment, _EXTENSION, 0).alias("extension"),
        (F.slice("segments", position + 2, depth) if same_tail else depth).alias(
            "tail"
        ),
    )
    exploded_segments = (
        routes.select(
            "segments", "requests", posexplode("segments").alias("place", "segment")
        )
        .where((segment != "") & ~segment.startswith(ID))
        .withColumn("slot", slot_key)
    )
    variants = exploded_segments.groupBy("slot", "segment", "place").agg(
        F.sum("requests").alias("requests")
    )
    candidates = variants.where(
        (position > 1) | (col("requests") < static_root_threshold)
    )
    # Past the first segment, a slot that already has a wildcard gets its remaining literals masked.
    has_wildcard = F.max((position > 1) & segment.startswith(NAME))
    slots = candidates.groupBy("slot").agg(
        ((count("*") >= min_variants) | has_wildcard).alias("open")
    )
    segments_to_mask = lookup_join(
        candidates.where(~segment.startswith(NAME)), slots.where("open"), "slot"
    )
    positions_to_mask = (
        lookup_join(
            exploded_segments,
            segments_to_mask.select("slot", "segment"),
            ["slot", "segment"],
        )
        .groupBy("segments")
        .agg(collect_set(position).alias("places"))
    )

    def mask_segment(value: Column, index: Column) -> Column:
        return when(
            holds("places", index), _replace_with_wildcard(value, NAME)
        ).otherwise(value)

    updates = {
        "segments": transform("segments", mask_segment),
        "changed": col("places").isNotNull(),
    }
    return _merged(
        routes.join(positions_to_mask, "segments", "left").withColumns(updates)
    )


def _merged(routes: DataFrame) -> DataFrame:
    return routes.groupBy("segments").agg(
        *(F.sum(name).alias(name) for name in _COUNTS),
        F.min("example_path").alias("example_path"),
        F.max("changed").alias("changed"),
    )


def _mask_id(segment: Column) -> Column:
    is_id = regexp_replace(segment, _EXTENSION, "").rlike(_ID_STEM)
    return when(is_id, _replace_with_wildcard(segment, ID)).otherwise(segment)


def _replace_with_wildcard(segment: Column, wildcard: str) -> Column:
    return concat(lit(wildcard), regexp_extract(segment, _EXTENSION, 0))
