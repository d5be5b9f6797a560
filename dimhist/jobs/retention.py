"""Data retention jobs: archive and drop a database, or erase attributes of specific members.

Both jobs are safe to rerun after an interruption. They only delete files written by the current process.
Files from earlier processes are logged and listed by ``Database.unused_folders`` for the storage owner to clean up.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from dimhist.errors import CopyMismatchError, SpecError
from dimhist.operators.joins import join_salted
from dimhist.operators.reconcile import same_rows
from dimhist.sources.catalog import Database
from dimhist.sources.scratch import materialize, tidying_up


def retire(database: Database, archive: Database) -> None:
    """Copy all tables in ``database`` to ``archive``, verify every copy, then drop ``database``."""
    if not database.exists():
        return
    if archive.location() == database.location():
        raise SpecError(
            f"{archive.name} must lie in another folder than {database.name}"
        )
    tables = database.tables()
    for table in tables:
        if not archive.has(table):
            archive.write(
                table, database.read(table), **_get_table_layout(database, table)
            )
    for table in tables:
        source_df = database.read(table)
        archived_df = archive.read(table)
        if source_df.dtypes != archived_df.dtypes or not same_rows(
            source_df, archived_df
        ):
            raise CopyMismatchError(
                f"{archive.name}.{table} differs from its original; nothing was dropped"
            )
    database.drop_database()


@tidying_up()
def erase(
    database: Database,
    tables: Sequence[str],
    members: DataFrame,
    attributes: Sequence[str],
) -> None:
    """Overwrite each table, setting ``attributes`` to null and ``erased`` to true on all rows of ``members``.

    ``members`` contains natural keys. Rows, surrogate keys and dates are preserved, so fact lookups still resolve.
    """
    erasure_keys_df = materialize(members.distinct().withColumn("_erase", lit(True)))
    for table in tables:
        existing_df = database.read(table)
        already_erased = (
            col("erased") if "erased" in existing_df.columns else lit(False)
        )
        joined_df = join_salted(existing_df, erasure_keys_df, members.columns, "left")
        joined_df = joined_df.withColumns(
            {name: when(isnull("_erase"), col(name)) for name in attributes}
        )
        erased_df = joined_df.withColumn(
            "erased", coalesce("_erase", already_erased)
        ).drop("_erase")
        database.write(
            table, erased_df, replace=True, **_get_table_layout(database, table)
        )
    database.free_storage()


def _get_table_layout(database: Database, table: str) -> dict:
    return {
        "partition_by": database.partition_columns(table),
        "properties": database.properties(table),
    }
