"""Loading, conforming, scanning and saving the five pharmacy tables.

A :class:`Store` bundles the five DataFrames. Every analysis takes a store as
its first argument, so the same code runs over files, catalog tables or
DataFrames built in memory.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apothecary.sources.schema import STOCK_LOG, TABLE_NAMES, TABLES, TableSpec


class Store:
    """The five tables of one pharmacy data set, already conformed, and its stock log if it has one.

    Tables may be given as DataFrames or as zero-argument loaders; a loader
    runs the first time its table is used, so a job that reads two tables
    never opens the other three.
    """

    def __init__(self, medicines, batches, members, invoices, invoice_lines, stock_log=None):
        self._sources = {
            "medicines": medicines,
            "batches": batches,
            "members": members,
            "invoices": invoices,
            "invoice_lines": invoice_lines,
        }
        if stock_log is not None:
            self._sources[STOCK_LOG.name] = stock_log
        self._loaded: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._sources:
            raise KeyError(f"the store has no table {name!r}, only {', '.join(self._sources)}")
        if name not in self._loaded:
            source = self._sources[name]
            self._loaded[name] = source if isinstance(source, DataFrame) else source()
        return self._loaded[name]

    medicines = property(lambda self: self.table("medicines"))
    batches = property(lambda self: self.table("batches"))
    members = property(lambda self: self.table("members"))
    invoices = property(lambda self: self.table("invoices"))
    invoice_lines = property(lambda self: self.table("invoice_lines"))
    stock_log = property(lambda self: self.table("stock_log"))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}

    @property
    def spark(self) -> SparkSession:
        for name in TABLE_NAMES:
            if name in self._loaded:
                return self._loaded[name].sparkSession
        return self.table("medicines").sparkSession

    def __repr__(self) -> str:
        return f"Store(loaded={sorted(self._loaded)})"

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, format: str = "parquet") -> "Store":
        """Reads ``{folder}/{table}.{format}`` for each table, on first use."""
        root = folder.rstrip("/")
        return cls(
            **{
                name: (lambda n=name: load_table(spark, n, f"{root}/{n}.{format}", format))
                for name in (*TABLE_NAMES, STOCK_LOG.name)
            }
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> "Store":
        """Reads the five catalog tables saved under ``namespace``."""
        return cls(
            **{
                n: (lambda n=n: conform(spark.table(f"`{namespace}`.`{n}`"), TABLES[n]))
                for n in TABLE_NAMES
            }
        )


def _spec(table: str | TableSpec) -> TableSpec:
    if isinstance(table, TableSpec):
        return table
    return STOCK_LOG if table == STOCK_LOG.name else TABLES[table]


def source_column(raw: DataFrame, spec: TableSpec, column: str) -> str | None:
    """Finds the raw column holding ``column``: its declared name or an alias, any case."""
    by_lower = {c.lower(): c for c in raw.columns}
    for candidate in (column, *spec.aliases.get(column, ())):
        if candidate.lower() in by_lower:
            return by_lower[candidate.lower()]
    return None


def conform(raw: DataFrame, table: str | TableSpec) -> DataFrame:
    """Renames and casts ``raw`` to the declared columns, in declared order.

    Columns may use the declared snake_case names or the original CamelCase
    ones. Values that do not parse as their type become null (``try_cast``);
    nothing is trimmed or recased. A column missing from the input takes its
    declared default (points become 0) or null; an explicit null stays null.
    """
    spec = _spec(table)
    cols: list[Column] = []
    for field in spec.schema.fields:
        source = source_column(raw, spec, field.name)
        if source is None:
            default = spec.defaults.get(field.name)
            # Parsing the default from text keeps the column nullable, as declared.
            text = None if default is None else str(default)
            value = F.lit(text).cast("string").try_cast(field.dataType)
        elif raw.schema[source].dataType == field.dataType:
            value = F.col(f"`{source}`")
        else:
            value = F.col(f"`{source}`").try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def _sources(schema: T.StructType, spec: TableSpec, column: str) -> list[str]:
    names = {name.lower() for name in (column, *spec.aliases.get(column, ()))}
    return [name for name in schema.names if name.lower() in names]


def _with_defaults(schema: T.StructType, spec: TableSpec) -> T.StructType:
    """The schema of files in which a part may lack a column that has a default.

    Spark gives rows of such a part the default noted in the schema; a null that is stored stays.
    """
    fields = list(schema.fields)
    for column, default in spec.defaults.items():
        for name in _sources(schema, spec, column):
            at = schema.names.index(name)
            text = f"CAST('{default}' AS {fields[at].dataType.simpleString()})"
            fields[at] = T.StructField(name, fields[at].dataType, True, {"EXISTS_DEFAULT": text})
    return T.StructType(fields)


def _merged_schema(spark: SparkSession, paths: list[str]) -> T.StructType | None:
    """The joint schema of Parquet files, from their footers; None if their types differ."""
    try:
        return spark.read.option("mergeSchema", True).parquet(*paths).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return None


def read_raw(
    spark: SparkSession, table: str | TableSpec, path: str, format: str = "parquet"
) -> list[DataFrame]:
    """Reads a table's files with the columns and types they have.

    Usually that is one DataFrame. Parquet parts that name a declared column differently, or
    store it with another type, are read apart, by halving the list of files until each group
    agrees. A part without a column that has a declared default gets the default.
    """
    spec = _spec(table)
    if format == "csv":
        return [spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)]
    if format != "parquet":
        return [spark.read.format(format).load(path)]
    found: list[DataFrame] = []
    groups = [[path]]
    while groups:
        paths = groups.pop()
        schema = _merged_schema(spark, paths)
        if schema is None or any(len(_sources(schema, spec, c)) > 1 for c in spec.columns):
            files = sorted(map(unquote, spark.read.parquet(*paths).inputFiles()))
            if len(files) > 1:
                half = len(files) // 2
                groups += [files[half:], files[:half]]
                continue
        found.append(spark.read.schema(_with_defaults(schema, spec)).parquet(*paths))
    return found


def load_table(
    spark: SparkSession, table: str | TableSpec, path: str, format: str = "parquet"
) -> DataFrame:
    """Reads one table with its declared columns and types.

    Parts of a folder may differ in columns, names and types: every value that fits its declared
    type is kept. A value that does not fit is read as null instead of failing, and so is one
    whose part lacks the column, unless the column has a declared default. Columns that are
    stored as declared are used as read, so Catalyst prunes columns and pushes filters into
    the scan.
    """
    parts = [conform(raw, table) for raw in read_raw(spark, table, path, format)]
    return reduce(DataFrame.unionByName, parts)


def load_store(spark: SparkSession, paths: dict[str, str], format: str = "parquet") -> Store:
    """Loads the five tables from ``paths`` (table name -> file location)."""
    missing = set(TABLE_NAMES) - set(paths)
    if missing:
        raise ValueError(f"no path given for {sorted(missing)}")
    return Store(**{name: load_table(spark, name, paths[name], format) for name in TABLE_NAMES})


def table_row_counts(store: Store) -> DataFrame:
    """One row per table with the number of rows read: ``table_name, row_count``.

    The five counts are computed as one union of five global aggregates, so
    each table is scanned once with only its key column read.
    """
    parts = [
        store.table(name)
        .select(F.col(TABLES[name].key))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_table(store: Store, table: str) -> DataFrame:
    """Every row and declared column of ``table``, as stored; nothing is filtered."""
    return store.table(table).select(*TABLES[table].columns)


def save_store(store: Store, namespace: str, location: str | None = None) -> DataFrame:
    """Creates ``namespace`` if missing and saves the five tables in it.

    Each table is written with ``saveAsTable`` in overwrite mode under its
    qualified name, so a second run replaces the tables instead of doubling
    them. Returns ``table_name, row_count`` read back from the saved tables.
    """
    spark = store.spark
    ddl = f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)
    for name in TABLE_NAMES:
        scan_table(store, name).write.mode("overwrite").format("parquet").saveAsTable(
            f"`{namespace}`.`{name}`"
        )
    saved = Store(**{n: spark.table(f"`{namespace}`.`{n}`") for n in TABLE_NAMES})
    return table_row_counts(saved).select(
        F.concat(F.lit(f"{namespace}."), F.col("table_name")).alias("table_name"), "row_count"
    )


SCAN_MEDICINES_SQL = "SELECT * FROM medicines"
SCAN_BATCHES_SQL = "SELECT * FROM batches"
SCAN_MEMBERS_SQL = "SELECT * FROM members"
SCAN_INVOICES_SQL = "SELECT * FROM invoices"
SCAN_INVOICE_LINES_SQL = "SELECT * FROM invoice_lines"
CONFORM_MEMBERS_SQL = "SELECT * FROM members"

LOAD_STORE_SQL = """
SELECT 'medicines' AS table_name, COUNT(*) AS row_count FROM medicines
UNION ALL SELECT 'batches', COUNT(*) FROM batches
UNION ALL SELECT 'members', COUNT(*) FROM members
UNION ALL SELECT 'invoices', COUNT(*) FROM invoices
UNION ALL SELECT 'invoice_lines', COUNT(*) FROM invoice_lines
"""
