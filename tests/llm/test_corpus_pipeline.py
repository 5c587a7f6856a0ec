"""All stages of corpus preparation, from documents to packed sequences."""

from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline


def test_from_documents_to_sequences(spark, small, tmp_path):
    """Real documents beside made-up ones: copies under later ids, and texts that have no language."""
    docs = spark.read.parquet(f"{small}/documents.parquet")
    last = docs.agg(F.max("doc_id")).first()[0]
    copies = docs.withColumn("doc_id", F.col("doc_id") + last + 1)
    blank = docs.limit(3).withColumn("doc_id", F.lit(3 * last) + F.monotonically_increasing_id()).withColumn(
        "text", F.when(F.col("doc_id") % 2 == 0, "12 34 !").cast("string"))
    docs.unionByName(copies).unionByName(blank.select(*docs.columns)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{small}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {row.doc_id for row in packed}
    assert len(kept) > docs.count() / 3 and max(kept) <= last
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
