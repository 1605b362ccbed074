SELECT sender, row_number() OVER (PARTITION BY sender ORDER BY messages DESC, template)::INT AS rank, template, messages
FROM (SELECT sender, masked AS template, count(*) AS messages
      FROM ({message_pattern_masking}) JOIN (SELECT DISTINCT msg_id, sender FROM short_messages) USING (msg_id)
      WHERE masked IS NOT NULL GROUP BY ALL)
