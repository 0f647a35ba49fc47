"""Export to an external relational database over JDBC.

Connection settings always come from the caller; nothing is read from the
environment or hard-coded. Writes are appends in parallel batches, one
connection per partition, capped by ``num_partitions`` so that a large
warehouse cannot open more connections than the database accepts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    batch_size: int = 10_000
    num_partitions: int = 8
    extra: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "batchsize": str(self.batch_size), "numPartitions": str(self.num_partitions)}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        opts.update(self.extra)
        return opts


def write_jdbc(df: DataFrame, table: str, target: JdbcTarget) -> None:
    """Append ``df`` to ``table`` of the database at ``target``."""
    df.write.format("jdbc").options(**target.options()).option("dbtable", table).mode("append").save()
