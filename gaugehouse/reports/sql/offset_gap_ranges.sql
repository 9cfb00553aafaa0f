SELECT _kafka_topic, _kafka_partition,
       lag(_kafka_offset) OVER in_order + 1 AS gap_first,
       _kafka_offset - 1 AS gap_last,
       _kafka_offset - lag(_kafka_offset) OVER in_order - 1 AS missing,
       ingested_at AS noticed_at
FROM {{ingested_offsets}}
WINDOW in_order AS (PARTITION BY _kafka_topic, _kafka_partition ORDER BY _kafka_offset)
QUALIFY missing > 0
