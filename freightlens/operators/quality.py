"""Data-quality audits: the declared keys, references, values and lengths, checked as jobs.

Parquet enforces none of the constraints the freight schema declares, so each
becomes a whole-table job that lists or counts the rows breaking it. Rows are
counted as given (an exact re-sent copy repeats its key) and values compare byte
for byte: ``'c000000005'`` and ``'C000000005 '`` are not ``'C000000005'``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import DECLARED_STATUSES
from ..session import ensure_checkpoint_dir
from ..sources.tables import PRIMARY_KEYS, SCHEMAS
from .common import MAX_BROADCAST_ROWS

# Declared references: (table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("shipments", "destination_id", "destinations", "destination_id"),
    ("dispatches", "destination_id", "destinations", "destination_id"),
    ("parcels", "client_id", "client_accounts", "client_id"),
    ("payments", "client_id", "client_accounts", "client_id"),
    ("container_packages", "client_id", "client_accounts", "client_id"),
    ("container_payments", "client_id", "client_accounts", "client_id"),
    ("parcels", "shipment_id", "shipments", "shipment_id"),
    ("expenses", "shipment_id", "shipments", "shipment_id"),
    ("receptions", "shipment_id", "shipments", "shipment_id"),
    ("expenses", "container_id", "containers", "container_id"),
    ("receptions", "container_id", "containers", "container_id"),
    ("container_packages", "container_id", "containers", "container_id"),
    ("container_payments", "container_id", "containers", "container_id"),
    ("containers", "dispatch_id", "dispatches", "dispatch_id"),
)

# Declared text lengths other than the identifiers, which are all varchar(10):
# (table or None for every table, column, length).
DECLARED_LENGTHS = (
    (None, "destination_name", 15),
    (None, "client_name", 50),
    (None, "phone", 13),
    ("client_accounts", "notes", 50),
    (None, "label", 50),
    (None, "details", 100),
    (None, "reason", 100),
    ("expenses", "description", 100),
    ("receptions", "notes", 100),
    ("dispatches", "notes", 50),
    (None, "color", 20),
    ("containers", "notes", 50),
    (None, "container_number", 20),
    ("container_packages", "description", 50),
    (None, "voucher", 100),
)
ID_LENGTH = 10


def declared_lengths(table: str) -> dict[str, int]:
    """Declared maximum length of each text column of a freight table."""
    limits = {}
    for field in SCHEMAS[table].fields:
        if field.name.endswith("_id"):
            limits[field.name] = ID_LENGTH
    for scope, column, length in DECLARED_LENGTHS:
        if (scope is None or scope == table) and column in SCHEMAS[table].fieldNames():
            limits[column] = length
    return limits


def audit_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row: ``key_value``, ``row_count``, ``violation``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return (counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
            .select(F.col(key).cast("string").alias("key_value"), "row_count",
                    F.when(F.col(key).isNull(), F.lit("NULL")).otherwise(F.lit("REPEATED"))
                    .alias("violation")))


def audit_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Non-NULL key values held by more than one row; many NULLs are allowed."""
    return (df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def audit_foreign_key(child: DataFrame, column: str, parent: DataFrame,
                      parent_key: str) -> DataFrame:
    """Non-NULL reference values with no parent row, and the rows holding each.

    The child is counted per value first (combining map-side), so the anti
    join sees one row per distinct value however skewed the reference is.
    """
    values = (child.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("row_count")))
    parents = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    return (values.join(parents.distinct(), column, "left_anti")
            .select(F.col(column).alias("orphan_value"), "row_count"))


def audit_enum(df: DataFrame, column: str, allowed) -> DataFrame:
    """Rows whose non-NULL value lies outside the allowed set (exact bytes)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))


def audit_lengths(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Per column, the number of values longer (in code points) than declared.

    One pass over the table counts every column at once; columns without a
    violation are left out.
    """
    if not limits:
        return df.sparkSession.createDataFrame(
            [], "column_name string, declared_length int, row_count bigint")
    counts = df.agg(*[F.count_if(F.length(F.col(c)) > n).alias(c) for c, n in limits.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(n).cast("int").alias("declared_length"),
                 F.col(c).cast("bigint").alias("row_count"))
        for c, n in limits.items()])).alias("x")).select("x.*")
    return stacked.where(F.col("row_count") > 0)


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing or repeated first-column keys of every table that declares one."""
    parts = [audit_primary_key(tables[name], key).select(F.lit(name).alias("table_name"), "*")
             for name, key in PRIMARY_KEYS.items()]
    return _union(parts).select("table_name", "key_value", "row_count", "violation")


def audit_reception_uniqueness(receptions: DataFrame) -> DataFrame:
    """Shipments referenced by more than one reception row."""
    return audit_unique(receptions, ["shipment_id"]).select("shipment_id", "row_count")


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan reference values of every declared foreign key."""
    parts = [audit_foreign_key(tables[child], column, tables[parent], key)
             .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "*")
             for child, column, parent, key in FOREIGN_KEYS]
    return _union(parts)


def audit_declared_status(shipments: DataFrame) -> DataFrame:
    """Shipments whose declared status is not exactly one of the two allowed values."""
    return audit_enum(shipments, "declared_status", DECLARED_STATUSES).select("shipment_id",
                                                                              "declared_status")


def audit_text_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than declared, counted per table and column."""
    parts = [audit_lengths(tables[name], declared_lengths(name))
             .select(F.lit(name).alias("table_name"), "*") for name in SCHEMAS]
    return _union(parts).select("table_name", "column_name", "declared_length", "row_count")


def _row_json(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def _settled_columns(table: str) -> list[tuple[str, str, str]]:
    """Columns of a table whose values are checked against others: ``(check, column, domain)``.

    Values of one domain are compared with each other: a key with all its copies, a reference with its parent's keys.
    """
    found = [("key", PRIMARY_KEYS[table], table)] if table in PRIMARY_KEYS else []
    found += [("reference", column, parent) for child, column, parent, _ in FOREIGN_KEYS if child == table]
    return found + ([("unique", "shipment_id", "received shipments")] if table == "receptions" else [])


def offending_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Values that break a key, uniqueness or reference rule: ``domain``, ``value``, ``repeated`` and ``orphan``.

    Keys and references of all tables are stacked and counted in one shuffle, which
    combines before it, so a reference that many rows share costs one row per task.
    """
    parts = []
    for name in SCHEMAS:
        checked = [F.struct(F.lit(domain).alias("domain"), F.col(column).alias("value"), F.lit(int(check != "reference")).alias("held"))
                   for check, column, domain in _settled_columns(name)]
        if checked:
            parts.append(tables[name].select(F.explode(F.array(*checked)).alias("x")).select("x.*"))
    return (_union(parts).where(F.col("value").isNotNull()).groupBy("domain", "value").agg(F.sum("held").alias("n"))
            .select("domain", "value", (F.col("n") > 1).alias("repeated"), (F.col("n") == 0).alias("orphan"))
            .where("repeated or orphan"))


def violating_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows breaking each check: ``check``, ``table_name``, ``column_name`` and the row as JSON text.

    Each table is read twice: once for the values that keys and references hold, and
    once to find the rows with an offending value and to check everything that a
    row tells by itself. Rows are turned into JSON only if they break a check.
    """
    ensure_checkpoint_dir(tables["shipments"].sparkSession)
    offending = offending_values(tables).checkpoint()
    sizes = {row["domain"]: row for row in offending.groupBy("domain").agg(
        F.count_if("repeated").alias("repeated"), F.count_if("orphan").alias("orphan")).collect()}

    def rows_of(name: str) -> DataFrame:
        rows, broken = tables[name], []
        breaks = lambda check, column, condition: broken.append(
            F.when(condition, F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"))))
        for at, (check, column, domain) in enumerate(_settled_columns(name)):
            kind = "orphan" if check == "reference" else "repeated"
            count = sizes[domain][kind] if domain in sizes else 0
            bad = F.lit(False)
            if count:
                values = offending.where((F.col("domain") == domain) & F.col(kind)).select(F.col("value").alias(column), F.lit(True).alias(f"_{at}"))
                rows = rows.join(F.broadcast(values) if count <= MAX_BROADCAST_ROWS else values, column, "left")
                bad = F.col(f"_{at}").isNotNull()
            breaks(check, column, bad | F.col(column).isNull() if check == "key" else bad)
        if name == "shipments":
            breaks("enum", "declared_status", ~F.col("declared_status").isin(*DECLARED_STATUSES))
        for column, length in declared_lengths(name).items():
            breaks("length", column, F.length(column) > length)
        checks = F.filter(F.array(*broken), lambda x: x.isNotNull())
        return (rows.select(F.lit(name).alias("table_name"), F.when(F.size(checks) > 0, _row_json(tables[name])).alias("row"), F.explode(checks).alias("x"))
                .select("x.check", "table_name", "x.column_name", "row"))

    # Most of the time here goes into planning, which the tables don't need to wait for each other with.
    with ThreadPoolExecutor() as pool:
        return _union(list(pool.map(rows_of, SCHEMAS)))


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Number of violating rows per check, table and column."""
    return (violations.groupBy("check", "table_name", "column_name")
            .agg(F.count(F.lit(1)).alias("violations")))


def data_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Whole-database count of violating rows per check, table and column."""
    return summarize_violations(violating_rows(tables))


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def client_duplicate_candidates(clients: DataFrame) -> DataFrame:
    """Client accounts whose names agree after normalizing case, spacing and composition.

    Names are put in Unicode NFC, trimmed, inner white space collapsed to one
    space and lower-cased; accents still matter. One row per normalized name
    held by two or more accounts, with their ids in ascending byte order.
    """
    from ..functions.names import normalized_name

    keyed = (clients.where(F.col("client_name").isNotNull())
             .select("client_id", normalized_name(F.col("client_name")).alias("normalized_name"))
             .where(F.col("normalized_name").isNotNull()))
    return (keyed.groupBy("normalized_name")
            .agg(F.count(F.lit(1)).alias("client_count"),
                 F.sort_array(F.collect_list("client_id")).alias("client_ids"))
            .where(F.col("client_count") >= 2))
