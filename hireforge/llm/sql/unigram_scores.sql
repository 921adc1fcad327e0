WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM (
        -- The CRC-32 of the id's digits: each is mixed in (the positive steps) and then shifted out bit by bit.
        SELECT *, xor(list_reduce(
            flatten(list_transform(string_split(doc_id::VARCHAR, ''),
                                   lambda digit: [ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0, 0])),
            lambda crc, step: if(step > 0, xor(crc, step), xor(crc >> 1, (crc & 1) * 3988292384)), 4294967295
        ), 4294967295) % 7 = 2 AS held_out
        FROM documents
    )
),
counts AS (SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known,
       (SELECT coalesce(sum(times), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(times, 0) + 1) / (SELECT coalesce(sum(times), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
