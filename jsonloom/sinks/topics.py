"""Topic writers: records go to a broker, or to a captured-topic folder.

Only ``key`` and ``value`` are carried; source partition, timestamp and
headers are not.  Null keys and values pass through unchanged.  The number
of records written is taken from the write itself with an ``Observation``,
so counting costs no second pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_topic(records: DataFrame, topic: str, *, bootstrap_servers: str | None = None,
                path: str | None = None, options: dict[str, str] | None = None) -> int:
    """Write ``key``/``value`` of ``records`` to ``topic``; returns the count.

    With ``bootstrap_servers`` the Kafka connector writes to the broker;
    otherwise the records are appended to the captured-topic folder ``path``
    (Parquet, ``key``/``value``/``topic`` columns).
    """
    if (bootstrap_servers is None) == (path is None):
        raise ValueError("give exactly one of bootstrap_servers or path")
    obs = Observation(f"topic-write-{uuid.uuid4().hex[:8]}")
    data = records.select("key", "value").observe(obs, F.count(F.lit(1)).alias("records"))
    if bootstrap_servers is not None:
        w = (data.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
             .option("topic", topic))
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
    else:
        data.withColumn("topic", F.lit(topic)).write.mode("append").parquet(path)
    return int(obs.get["records"])
