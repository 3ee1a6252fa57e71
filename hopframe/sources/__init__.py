"""Sources and sinks: message logs (Kafka or Parquet), probe CSV files and the reply table."""
