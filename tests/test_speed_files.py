"""Test that the speed view avoids Parquet encodings that are slow to write, regardless of session config."""

import pyarrow.parquet as pq

from shiftmetrics.sources.tables import DataFolder
from shiftmetrics.stores.views import SpeedView
from shiftmetrics.streaming.runner import Schedule
from shiftmetrics.streaming.speed import start_speed_view
from tests.builders import at, sample, make_topic_rows, write_data_folder
from tests.compare import collect_sorted_rows

TIMESTAMP_TYPE = "spark.sql.parquet.outputTimestampType"


def test_writes_int64_timestamps_and_dictionary_encodes_only_low_cardinality_columns(
    spark, configure, tmp_path
):
    configure({TIMESTAMP_TYPE: "INT96"})
    messages = make_topic_rows([sample("ñu", -1.5, at(hours=5), "año.í")] * 100)
    data = DataFolder(
        spark, write_data_folder(tmp_path / "data", metric_messages=messages)
    )
    view = SpeedView(spark, f"{tmp_path}/view")
    schedule = Schedule.drain_afresh(spark)
    start_speed_view(
        data.stream("metric_messages"), data.specs(), [view.write_batch], schedule
    ).awaitTermination()
    assert (
        collect_sorted_rows(view.rows())
        == [(at(hours=5), None, None, "ñu", "año.í", -1.5)] * 100
    )

    (file,) = view.rows().inputFiles()
    chunks = (
        pq.read_metadata(file.removeprefix("file://")).row_group(0).to_dict()["columns"]
    )
    columns = {chunk["path_in_schema"]: chunk for chunk in chunks}
    assert (
        columns["fecha"]["physical_type"]
        == columns["msg_time"]["physical_type"]
        == "INT64"
    )
    assert (
        columns["nodo"]["has_dictionary_page"]
        and not columns["msg_time"]["has_dictionary_page"]
    )

    SpeedView(spark, f"{tmp_path}/copy").write_batch(view.rows(), "first")
    assert spark.conf.get(TIMESTAMP_TYPE) == "INT96"
