import tempfile

from pyspark.sql import functions as F

from doclayers.plans import queries as q
from doclayers.streaming.sync import read_current, start_sync
from tests.golden import write_inputs


def test_restarted_stream_equals_batch_winners(spark):
    folder = tempfile.mkdtemp(prefix="stream-in-", dir="/tmp")
    write_inputs(spark, folder)
    docs = spark.read.parquet(f"{folder}/couch_docs.parquet")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # Newer revisions arrive first, older ones and the deletion later.
    newer = docs.filter(F.col("rev").startswith("2-") & ~F.col("deleted"))
    rest = docs.subtract(newer)
    newer.coalesce(1).write.mode("append").parquet(f"{work}/source")
    start_sync(spark, f"{work}/source", f"{work}/table", f"{work}/ckpt").awaitTermination()
    rest.coalesce(1).write.mode("append").parquet(f"{work}/source")
    docs.limit(3).coalesce(1).write.mode("append").parquet(f"{work}/source")  # rows delivered twice
    start_sync(spark, f"{work}/source", f"{work}/table", f"{work}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in read_current(spark, f"{work}/table").collect())
    want = sorted(tuple(r) for r in q.current_documents(spark, folder).collect())
    assert got == want
    assert all(r[1] != "gone" for r in got)
