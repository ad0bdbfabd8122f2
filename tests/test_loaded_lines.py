"""Bulk-loaded lines, over made-up lines."""

from pyspark.sql import functions as F

from spark_defer.plans.lines import load_lines


def test_each_line_is_read_and_decoded_once(spark, tmp_path):
    made_up = [("a.txt", 1, 'k:{"inputs":{"id":1}}'), ("a.txt", 2, "no separator"), ("a.txt", 3, "k:{"), ("a.txt", 4, "# comment")]
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        reads.add(1)
        return line

    lines = spark.createDataFrame(made_up, "file_name string, line_no long, line string")
    lines = lines.withColumn("line", counted.asNondeterministic()("line"))
    emissions = load_lines(spark, lines, 1000, 50, out=f"{tmp_path}/out").collect()
    assert reads.value == len(made_up)
    assert sorted((r.line_no, r.emission, r.value, r.ts_ms) for r in emissions) == [
        (1, "delayed", '{"inputs":{"id":1,"second":"Y"}}', 1050), (1, "first", '{"inputs":{"id":1,"second":"Y"}}', 1000)]
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert sorted((r.line_no, r.line, r.reason) for r in rejected) == [
        (2, "no separator", "no_separator"), (3, "k:{", "malformed_json")]
