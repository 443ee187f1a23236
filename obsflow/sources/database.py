"""Keyed tables in a relational database, accessed over JDBC.

Spark's JDBC writer commits per task: a failed job leaves a partial write, and a task that is
retried after its commit writes duplicates. To avoid this, executors write to a staging table, its
row count is verified, and a single transaction loads the rows into the target table. This also
preserves the target's constraints, defaults and grants, which Spark's overwrite mode would drop.

The SQL is standard: PostgreSQL 15 or later and Apache Derby both support ``MERGE``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.clock import date_of, is_on_dates
from obsflow.schemas import TableSpec
from obsflow.sources.literals import create_empty_df
from obsflow.sources.tables import Batch, Table
from obsflow.workspace import materialize, observed, is_local_mode

SETTINGS_PREFIX = "spark.obsflow.jdbc."
STAGING_ATTEMPTS = 3

# Inclusive bounds of the Gregorian cutover gap. JDBC would convert any date in it to 15 October.
SKIPPED_DAYS = ("1582-10-05", "1582-10-14")


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties, and the maximum number of concurrent connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database that ``spark.obsflow.jdbc.url`` names, if any.

        Other settings with that prefix, such as ``user``, become connection properties.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, settings, connections)

    @classmethod
    def embedded(cls, spark: SparkSession, name: str) -> Database:
        """Return the named in-memory Derby database. It opens no port and is only visible to this JVM."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
            )
        system = spark._jvm.java.lang.System
        if system.getProperty("derby.stream.error.file") is None:
            # Prevent Derby from leaving a log file in the working directory.
            system.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
        return cls(
            f"jdbc:derby:memory:{uuid.uuid5(uuid.NAMESPACE_URL, name)};create=true",
            connections=4,
        )

    def options(self) -> dict[str, str]:
        return {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }

    def has_table(self, spark: SparkSession, name: str) -> bool:
        """Check whether the table exists by trying to read its schema, as Spark's JDBC writer does."""
        try:
            return bool(
                spark.read.jdbc(self.url, name, properties=self.options()).columns
            )
        except (Py4JJavaError, PySparkException):
            return False

    def transact(self, spark: SparkSession, *statements: str) -> None:
        """Run the statements in one transaction."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


class DatabaseTable(Table):
    """A JDBC table defined by a :class:`TableSpec`. Columns outside the spec get their database defaults."""

    def __init__(self, spark: SparkSession, database: Database, spec: TableSpec):
        super().__init__(spark, spec)
        self.database = database

    def create(self) -> None:
        """Create the table if it is missing, with constraints against duplicate keys and nulls in required columns."""
        spec = self.layout
        if self.database.has_table(self.spark, spec.name):
            return
        self._create(spec.name)
        statements = [
            f'ALTER TABLE {spec.name} ALTER COLUMN "{name}" SET NOT NULL'
            for name in spec.required
        ]
        if spec.dated_by:
            statements.append(
                f'CREATE INDEX {spec.name}_by_date ON {spec.name} ("{spec.dated_by}")'
            )
        self.database.transact(self.spark, *statements, *self._unique_key())

    def read(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read the table in parallel, pushing down one date range predicate per connection."""
        if dates is not None and not dates:
            return create_empty_df(self.spark, self.layout.schema)
        self._require_utc()
        predicates = self._date_ranges(dates) if self.layout.dated_by else None
        df = self.spark.read.jdbc(
            self.database.url,
            self.layout.name,
            predicates=predicates,
            properties=self.database.options(),
        ).select(*self.layout.columns)
        return (
            df if dates is None else df.where(is_on_dates(self.layout.dated_by, dates))
        )

    def snapshot(self) -> DataFrame:
        return materialize(self.read())

    def append(self, rows: DataFrame) -> int:
        with self._staged(rows) as (staging_table, row_count):
            self.database.transact(self.spark, self._copy_from(staging_table))
        return row_count

    def replace(self, rows: DataFrame) -> int:
        with self._staged(rows) as (staging_table, row_count):
            self.database.transact(
                self.spark,
                f"DELETE FROM {self.layout.name}",
                self._copy_from(staging_table),
            )
        return row_count

    def upsert(self, batch: Batch, keep: Sequence[str] = ()) -> int:
        spec = self.layout
        conditions = [f't."{name}" = s."{name}"' for name in spec.key]
        # Some databases ignore trailing spaces in string comparisons.
        conditions += [
            f'LENGTH(t."{name}") = LENGTH(s."{name}")' for name in self._key_texts()
        ]
        updates = [
            f'"{name}" = s."{name}"'
            for name in spec.columns
            if name not in (*spec.key, *keep)
        ]
        with self._staged(self._with_unique_keys(batch.rows)) as (
            staging_table,
            row_count,
        ):
            columns, values = self._inserted()
            self.database.transact(
                self.spark,
                f"MERGE INTO {spec.name} t USING {staging_table} s ON {' AND '.join(conditions)} "
                f"WHEN MATCHED THEN UPDATE SET {', '.join(updates)} "
                f"WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})",
            )
        return row_count

    def _unique_key(self) -> list[str]:
        table = self.layout.name
        if not self._has_indexable_key():
            return []
        padding_statements = [
            f"ALTER TABLE {table} ADD {clause}"
            for name, expr in self._paddings().items()
            for clause in (
                f'COLUMN "{name}" INTEGER NOT NULL DEFAULT 0',
                f'CHECK ("{name}" = {expr})',
            )
        ]
        columns = ", ".join(
            f'"{name}"' for name in (*self.layout.key, *self._paddings())
        )
        return [
            *padding_statements,
            f"CREATE UNIQUE INDEX {table}_key ON {table} ({columns})",
        ]

    def _key_texts(self) -> list[str]:
        return [
            name for name in self.layout.key if self.layout.columns[name] == "string"
        ]

    def _has_indexable_key(self) -> bool:
        """Check whether the key can be indexed. Some databases store unbounded strings as non-indexable LOBs."""
        return (
            bool(self.layout.key)
            and set(self._key_texts()) <= self._bounded_texts().keys()
        )

    def _paddings(self, prefix: str = "") -> dict[str, str]:
        """Return extra key columns and their SQL to count trailing spaces, which Derby ignores in comparisons."""
        if not (
            self.database.url.startswith("jdbc:derby:") and self._has_indexable_key()
        ):
            return {}
        column_refs = {name: f'{prefix}"{name}"' for name in self._key_texts()}
        return {
            f"{name}_padding": f"LENGTH({ref}) - LENGTH(RTRIM({ref}))"
            for name, ref in column_refs.items()
        }

    def _bounded_texts(self) -> dict[str, int]:
        return {
            name: limit
            for name, limit in self.layout.max_lengths.items()
            if name in self.layout.required
        }

    def _require_utc(self) -> None:
        if "timestamp_ntz" in self.layout.columns.values() and (
            zones := _find_non_utc_timezones(self.spark)
        ):
            raise RuntimeError(
                f"JDBC would shift times by the JVM zone {min(zones)}; pass -Duser.timezone=UTC"
            )

    def _refusing_skipped_days(self, rows: DataFrame) -> DataFrame:
        def validate_date(name: str) -> Column:
            message = F.concat(
                F.lit(f"{self.layout.name}: JDBC cannot carry the {name} "),
                F.col(name).cast("string"),
            )
            in_cutover_gap = date_of(name).between(
                *(F.lit(day).cast("date") for day in SKIPPED_DAYS)
            )
            return F.when(in_cutover_gap, F.raise_error(message)).otherwise(F.col(name))

        temporal_columns = [
            name
            for name, dtype in self.layout.columns.items()
            if dtype in ("date", "timestamp_ntz")
        ]
        return rows.withColumns(
            {name: validate_date(name) for name in temporal_columns}
        )

    def _inserted(self) -> tuple[str, str]:
        """Return the column and value lists for an INSERT from a staging table aliased as ``s``."""
        values = {name: f's."{name}"' for name in self.layout.columns}
        existing = self.spark.read.jdbc(
            self.database.url, self.layout.name, properties=self.database.options()
        ).columns
        values |= {
            name: expr
            for name, expr in self._paddings("s.").items()
            if name in existing
        }
        return ", ".join(f'"{name}"' for name in values), ", ".join(values.values())

    def _copy_from(self, staging_table: str) -> str:
        columns, values = self._inserted()
        return f"INSERT INTO {self.layout.name} ({columns}) SELECT {values} FROM {staging_table} s"

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", url=self.database.url, query=sql, **self.database.options()
        )

    def _create(self, name: str) -> None:
        writer = create_empty_df(self.spark, self.layout.schema).write
        if limits := self._bounded_texts():
            # Double the limits: they are in code points, and some databases count those above U+FFFF as two.
            writer.option(
                "createTableColumnTypes",
                ", ".join(f"{c} VARCHAR({2 * n})" for c, n in limits.items()),
            )
        writer.jdbc(self.database.url, name, "ignore", self.database.options())

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[tuple[str, int]]:
        """Load ``rows`` exactly once into a temporary staging table and yield its name and row count."""
        staging_table = f"{self.layout.name}_{uuid.uuid4().hex[:12]}"
        self._require_utc()
        self.create()
        self._create(staging_table)
        try:
            yield staging_table, self._fill(
                staging_table, self._refusing_skipped_days(self._fitted(rows))
            )
        finally:
            self.database.transact(self.spark, f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, rows: DataFrame) -> int:
        # Coalescing to the connection limit would also reduce upstream parallelism.
        repartitioned_df = rows.repartition(self.database.connections)
        for _ in range(STAGING_ATTEMPTS):
            observed_df, observation = observed(repartitioned_df, rows=F.count("*"))
            observed_df.write.jdbc(
                self.database.url, staging_table, "append", self.database.options()
            )
            if (
                self._query(f"SELECT COUNT(*) AS n FROM {staging_table}").first()[0]
                == observation.get["rows"]
            ):
                return observation.get["rows"]
            self.database.transact(self.spark, f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"{self.layout.name}: retried tasks kept repeating rows; the table is unchanged"
        )

    def _date_ranges(self, dates: Collection[dt.date] | None) -> list[str] | None:
        column = self.layout.dated_by
        if dates is None:
            bounds_df = self._query(
                f'SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {self.layout.name}'
            )
            dates = bounds_df.select(date_of("low"), date_of("high")).first()
            if None in tuple(dates):
                return None
        min_date = min(dates)
        num_days = (max(dates) - min(dates)).days + 1
        num_partitions = min(num_days, self.database.connections)
        boundaries = [
            min_date + dt.timedelta(num_days * i // num_partitions)
            for i in range(num_partitions + 1)
        ]
        literal = (
            "{{d '{}'}}"
            if self.layout.columns[column] == "date"
            else "{{ts '{} 00:00:00'}}"
        )
        return [
            f'"{column}" >= {literal.format(start)} AND "{column}" < {literal.format(end)}'
            for start, end in pairwise(boundaries)
        ]


@cache
def _find_non_utc_timezones(spark: SparkSession) -> set[str]:
    """Return the non-UTC default time zones of the driver and executor JVMs, probing with one task per core."""
    default_zone = F.java_method(F.lit("java.time.ZoneId"), F.lit("systemDefault"))
    executor_zones = (
        spark.range(spark.sparkContext.defaultParallelism)
        .select(default_zone)
        .distinct()
        .collect()
    )
    zone_id_class = spark._jvm.java.time.ZoneId
    zone_names = {
        zone_id_class.systemDefault().toString(),
        *(name for (name,) in executor_zones),
    }
    return {
        name
        for name in zone_names
        if zone_id_class.of(name).normalized().toString() != "Z"
    }
