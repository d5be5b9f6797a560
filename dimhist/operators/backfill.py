"""Backfilling a late-arriving snapshot into existing dimension history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nvl

from dimhist.functions.columns import pack_struct
from dimhist.functions.compare import differs
from dimhist.functions.dates import moment
from dimhist.operators.joins import join_salted
from dimhist.operators.merge import upsert
from dimhist.operators.numbering import assign_surrogate_keys, get_max_surrogate_key
from dimhist.operators.staging import stage
from dimhist.sources.scratch import materialize
from dimhist.spec import DimensionSpec


def backfill(
    dimension: DataFrame, source: DataFrame, spec: DimensionSpec, as_of: date
) -> DataFrame:
    """Split each version that spans ``as_of`` at that date if its Type 2 attributes differ from ``source``.

    The new version takes the late-arriving values and the rest of the interval, and the member's
    later version numbers are incremented. Records with no Type 2 change are ignored, because a
    stale Type 1 value must not overwrite a newer one.
    """
    split_time = moment(as_of).cast(dimension.schema["begin_date"].dataType)
    is_spanning = coalesce(
        (col("begin_date") < split_time) & nvl(col("end_date") > split_time, lit(True)),
        lit(False),
    )
    is_later = coalesce(col("begin_date") >= split_time, lit(False))

    late_records = stage(source, spec, dimension.schema).select(
        *spec.keys, pack_struct(spec.attributes).alias("_late")
    )
    spanning_versions = dimension.where(is_spanning)
    joined = join_salted(spanning_versions, late_records, spec.keys).withColumn(
        "_stored", pack_struct(spec.attributes)
    )
    changed = materialize(
        joined.where(differs("_stored", "_late", spec.type2, dimension.schema)).drop(
            "_stored"
        )
    )

    closed_versions = changed.withColumns(
        {"end_date": split_time, "most_recent": lit("N")}
    )
    late_values = {name: col("_late")[name] for name in spec.attributes}
    new_versions = changed.withColumns(
        late_values | {"begin_date": split_time, "version": expr("version + 1")}
    )
    new_versions = new_versions.withColumn("_origin", col("key")).drop("_late")
    new_versions = assign_surrogate_keys(
        new_versions,
        [*spec.keys, "_origin"],
        get_max_surrogate_key(dimension),
        stored=True,
    )
    updates = closed_versions.drop("_late").unionByName(new_versions.drop("_origin"))

    version_offsets = changed.select(*spec.keys).distinct().withColumn("_moved", lit(1))
    later_versions = join_salted(
        dimension.where(is_later), version_offsets, spec.keys, "left"
    )
    later_versions = later_versions.withColumn(
        "version", expr("version + coalesce(_moved, 0)")
    ).drop("_moved")
    return (
        upsert(spanning_versions, updates)
        .unionByName(later_versions)
        .unionByName(dimension.where(~is_spanning & ~is_later))
    )
