SELECT topic, kafka_partition, kafka_offset, outcome AS reason, text AS value
FROM outcomes
WHERE outcome NOT IN ('tombstone', 'landable')
