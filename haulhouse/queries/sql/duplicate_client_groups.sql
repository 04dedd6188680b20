WITH RECURSIVE contacts AS (
    SELECT client_id, email AS contact FROM latest_client WHERE contains(email, '@')
    UNION ALL
    SELECT client_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM latest_client
    WHERE length(contact) >= 7
), reached (client_id, other) AS (
    SELECT client_id, client_id FROM latest_client
    UNION
    SELECT reached.client_id, theirs.client_id
    FROM reached
    JOIN contacts AS ours ON ours.client_id = reached.other
    JOIN contacts AS theirs ON theirs.contact = ours.contact
)
SELECT client_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached
GROUP BY client_id
