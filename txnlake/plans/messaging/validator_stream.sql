-- uses: validated_messages
SELECT count(*) - count(error) AS valid_count, count(error) AS invalid_count,
       count(error) AS letters_sent
FROM validated_messages
