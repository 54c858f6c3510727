"""Tables that everybody finds by schema and table name.

Spark can't overwrite a table that it reads. Each load therefore writes a folder of its own, and
partitions of the named table then point to it. One partition, ``current``, holds what later loads
may change and moves to a new folder with every load; the others are appended once and stay.
Moving ``current`` is the last step of a load and takes effect at once, so a load that stopped
midway counts as not done, and a table whose first load did not finish doesn't exist.

The names outlive a session only in a catalog that does, such as a Hive metastore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "part"
CURRENT = "current"


class NamedTable:
    """The table ``name`` below the folder ``root``. block: a further partition column of type bigint."""

    def __init__(self, spark: SparkSession, name: str, root: str, block: str | None = None):
        self.spark, self.name, self.block = spark, name, block
        self._current: str | None = None
        self.keys = [PART, *[block] * bool(block)]
        self.folder = f"{root.rstrip('/')}/{name.split('.')[-1]}"
        self.current = f"PARTITION ({PART}='{CURRENT}'" + (f", {block}=-1)" if block else ")")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _listed(self, part: str) -> list[str]:
        """The partitions of one part."""
        return [x for x, in self.spark.sql(f"SHOW PARTITIONS {self.name} PARTITION ({PART}='{part}')").collect()]

    def current_run(self) -> str | None:
        """The load that wrote the current rows; None if there are none."""
        if self._current is None and self.exists() and self._listed(CURRENT):
            shown = self.spark.sql(f"DESCRIBE EXTENDED {self.name} {self.current}").collect()
            location = next(r["data_type"] for r in shown if r["col_name"] == "Location")
            self._current = location.split("/run=")[1].split("/")[0]
        return self._current

    def holds(self, run: str) -> bool:
        """Whether this load has finished. Loads are named in the order in which they are made."""
        current = self.current_run()
        return current >= run if current else self.exists() and bool(self._listed(run))

    def loaded(self, run: str) -> DataFrame:
        """The rows that a finished load wrote."""
        return self.spark.read.schema(self.read().schema).parquet(f"{self.folder}/run={run}")

    def read(self) -> DataFrame | None:
        """All rows with their partition columns; None if there is no such table."""
        return self.spark.table(self.name) if self.exists() else None

    def rows(self) -> DataFrame | None:
        """All rows; None if there is no such table."""
        rows = self.read()
        return rows if rows is None else rows.drop(PART, *[self.block] * bool(self.block))

    def load(self, rows: DataFrame, run: str) -> None:
        """Write one load and show it. rows: with the column ``part``, ``current`` or the load itself, and the
        block, -1 for current rows. Repeating a load gives the same table."""
        self.write(rows, run)
        self.show(rows.schema, run)

    def write(self, rows: DataFrame, run: str) -> None:
        """Write the files of one load; the table stays as it is."""
        # A static overwrite also replaces partitions that an interrupted attempt left behind.
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*self.keys).parquet(f"{self.folder}/run={run}"))

    def show(self, schema: StructType, run: str) -> None:
        """Let the table take in a load that has been written, whose rows have this schema."""
        folder, keys = f"{self.folder}/run={run}", self.keys
        self._declare(StructType([f for f in schema if f.name not in keys]))
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder + "".join(f"/{x}=*" for x in keys))
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        moved, added = None, []
        for place in sorted(x.getPath().toString() for x in found):
            values = dict(x.split("=", 1) for x in place.split("/")[-len(keys):])
            if values[PART] == CURRENT:
                moved = place
            else:
                block = f", {self.block}={values[self.block]}" if self.block else ""
                added.append(f"PARTITION ({PART}='{values[PART]}'{block}) LOCATION '{place}'")
        if added:
            self._alter(f"ADD IF NOT EXISTS {' '.join(added)}")
        if self.current_run():  # without current rows its partition goes; the files stay
            self._alter(f"{self.current} SET LOCATION '{moved}'" if moved else f"DROP {self.current}")
        elif moved:
            self._alter(f"ADD {self.current} LOCATION '{moved}'")
        self._current = run if moved else None
        self.spark.catalog.refreshTable(self.name)

    def _alter(self, change: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {change}")

    def _declare(self, schema: StructType) -> None:
        """Create the table, or add the columns that it lacks; rows stored earlier read null in these."""
        listed = lambda fields: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        if self.exists():
            new = [f for f in schema if f.name not in self.spark.table(self.name).columns]
            if new:
                self._alter(f"ADD COLUMNS ({listed(new)})")
            return
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name.split('.')[0]}")
        block = f", {self.block} BIGINT" if self.block else ""
        keys = f"{PART}, {self.block}" if self.block else PART
        self.spark.sql(f"CREATE TABLE {self.name} ({listed(schema)}, {PART} STRING{block}) USING parquet "
                       f"PARTITIONED BY ({keys}) LOCATION '{self.folder}'")


def create_if_absent(table: NamedTable, rows: DataFrame) -> bool:
    """Make ``rows`` the first load of a table unless it exists; whether it was made.

    What an unfinished first write left in the table's folder is no table, so it doesn't stop the next one.
    """
    if table.exists():
        return False
    table.load(rows.withColumn(PART, F.lit(CURRENT)), "first")
    return True
