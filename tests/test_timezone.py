"""Results do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from compare import diff, rows_of
from reelscope.plans import catalog_jobs, market_jobs, monitoring_jobs


def _epoch(df):
    return df.select(*[F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
                       else F.col(f.name) for f in df.schema.fields])


@pytest.mark.parametrize("job", [catalog_jobs.yearly_stats, market_jobs.market_samples, market_jobs.gauge_resample,
                                 monitoring_jobs.host_cpu_pct, monitoring_jobs.samples_roundtrip])
def test_same_result_in_another_time_zone(spark, data_root, job):
    data_dir = f"{data_root}/sf0.001"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(_epoch(job(spark, data_dir)).toPandas())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = rows_of(_epoch(job(spark, data_dir)).toPandas())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert diff(other, utc) is None
