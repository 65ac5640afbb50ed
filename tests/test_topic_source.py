from unittest.mock import MagicMock

from postflow.sources.topic import subscribed


def test_subscription_passes_topics_and_offsets_to_the_connector():
    spark, reader = MagicMock(), MagicMock()
    spark.readStream.format.return_value = reader
    reader.options.return_value = reader.option.return_value = reader
    assert subscribed(spark, "broker:9092", "posts,likes", "latest", {"failOnDataLoss": "false"}) is reader.load.return_value
    spark.readStream.format.assert_called_once_with("kafka")
    reader.options.assert_called_once_with(failOnDataLoss="false")
    assert dict(c.args for c in reader.option.call_args_list) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "posts,likes", "startingOffsets": "latest"}
