SELECT DISTINCT msg_id, regexp_replace(regexp_replace(text, '[0-9]+', '数字', 'g'), '[a-z]+', '小写字母', 'g') AS masked
FROM short_messages
