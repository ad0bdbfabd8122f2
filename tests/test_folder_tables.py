from spark_defer.sources.records import read_topic_table


def test_stream_reads_one_file_and_a_folder_alike(spark, sf0001, tmp_path):
    """A landed table is one file when small and a folder of part files when large."""
    one = f"{sf0001}/topic_records.parquet"
    parts = f"{tmp_path}/topic_records.parquet"
    read_topic_table(spark, one).repartition(3).write.parquet(parts)
    counts = []
    for i, path in enumerate((one, parts)):
        stream = read_topic_table(spark, path, streaming=True)
        writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state{i}")
        writer.trigger(availableNow=True).start(f"{tmp_path}/out{i}").awaitTermination()
        counts.append(spark.read.parquet(f"{tmp_path}/out{i}").count())
    assert counts[0] == counts[1] == read_topic_table(spark, one).count() > 0
