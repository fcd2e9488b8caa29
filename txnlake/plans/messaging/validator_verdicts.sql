-- uses: validated_messages
SELECT kafka_partition, kafka_offset, error FROM validated_messages
