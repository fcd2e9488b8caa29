-- as_sent is meant as a JSON value: the spelling of its numbers is free.
-- uses: validated_messages
SELECT kafka_partition, kafka_offset, transaction_id, customer_id, amount,
       json_array(document -> '$.transaction_id', document -> '$.customer_id',
                  document -> '$.amount')::VARCHAR AS as_sent
FROM validated_messages
WHERE error IS NULL
