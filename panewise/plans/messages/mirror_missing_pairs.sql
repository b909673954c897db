SELECT msg_key, msg_value FROM message_log
EXCEPT
SELECT msg_key, msg_value FROM mirror_log
