-- Without got, which only shows values to a reader.
SELECT kafka_partition, kafka_offset, len(errors) = 0 AS is_valid, len(errors)::INTEGER AS error_count,
       coalesce(array_to_string(errors, '; '), '') AS errors
FROM verdicts
