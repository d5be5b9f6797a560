"""Organization and person dimensions derived from the staff feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from dimhist.functions.columns import pack_struct
from dimhist.functions.numbers import to_integer
from dimhist.operators.dedupe import dedupe
from dimhist.operators.history import build_dimension
from dimhist.operators.identity import find_identity_chains
from dimhist.operators.presence import Snapshots
from dimhist.operators.sizing import repartition_by_keys, estimate_task_count
from dimhist.operators.staging import with_snapshot_date
from dimhist.operators.summaries import mode_by_key
from dimhist.plans.staff import MEMBER_KEY
from dimhist.plans.staff.loads import STAFF_SPEC_PATH
from dimhist.plans.tables import read, get_results_database
from dimhist.sources.catalog import Warehouse
from dimhist.sources.scratch import tidying_up
from dimhist.spec import DimensionSpec, LoadSpec


@tidying_up()
def organization_dimension_build(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the organization dimension, using each organization's most frequent attribute values per snapshot."""
    spec = DimensionSpec.of(
        ["home_organization"],
        type2=["organization_level"],
        type1=["home_organization_description"],
    )
    employees_df = with_snapshot_date(
        read(spark, data_dir, "employees"), "run_date"
    ).where("home_organization IS NOT NULL")
    organizations_df = mode_by_key(
        employees_df, [*spec.keys, "snapshot_date"], spec.attributes
    )
    return get_results_database(spark, warehouse).write(
        "organization_dim", build_dimension(organizations_df, spec, "snapshot_date")
    )


@tidying_up()
def person_dimension_build(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the person dimension, where a transfer or last name change creates a new version, not a new member.

    Tracks all attributes of the staff dimension. Each unlinked member is treated as a separate person.
    Members with a null key column are never linked.
    """
    feed_df = read(spark, data_dir, "employees")
    mutable_key_cols = ["last_name", "home_organization"]
    staff_spec = LoadSpec.from_file(STAFF_SPEC_PATH).dimension
    chains_df = (
        find_identity_chains(
            Snapshots.of(feed_df, "run_date"), MEMBER_KEY, mutable_key_cols
        )
        .where("node != root")
        .drop("size")
    )
    # Packing the key into a struct makes the join null-safe and lets it reuse the deduplication's partitioning.
    nodes_df = (
        with_snapshot_date(feed_df, "run_date")
        .withColumn("node", pack_struct(MEMBER_KEY))
        .drop(*MEMBER_KEY)
    )
    members_df = dedupe(nodes_df, ["node", "snapshot_date"], deal_by=["node"]).join(
        chains_df, "node", "left"
    )
    person_key_exprs = {
        f"person_{name}": coalesce("root", "node")[name] for name in MEMBER_KEY
    }
    persons_df = members_df.select("node.*", "*").withColumns(
        person_key_exprs | {"pay_rate": to_integer(col("pay_rate"))}
    )
    persons_df = repartition_by_keys(
        persons_df.drop("node", "root"),
        list(person_key_exprs),
        estimate_task_count(feed_df),
    )
    type2, type1 = (
        [field.target for field in fields]
        for fields in (staff_spec.type2, staff_spec.type1)
    )
    spec = DimensionSpec.of(
        list(person_key_exprs),
        type2=[*mutable_key_cols, *type2],
        type1=type1,
        rank_by=mutable_key_cols,
    )
    return get_results_database(spark, warehouse).write(
        "person_dim", build_dimension(persons_df, spec, "snapshot_date")
    )
