-- uses: checked_messages
SELECT * FROM checked_messages WHERE failure_reason IS NOT NULL
