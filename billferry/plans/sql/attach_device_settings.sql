-- Each live service with its device's settings.
WITH settings AS (
    SELECT device_id AS nas_id, max(val) FILTER (setting = 'IP') AS nas_ip,
        max(val) FILTER (setting = 'Agent-Remote-Id') AS nas_mac, max(val) FILTER (setting = 'Community') AS community
    FROM (SELECT device_id, unnest(settings, recursive := true) FROM devices)
    GROUP BY device_id
)
SELECT login_id, nas_id, coalesce(nas_ip, '') AS nas_ip, coalesce(nas_mac, '') AS nas_mac,
    coalesce(community, '') AS nas_password, port_name, coalesce(outer_vlan, 1) AS server_vlan,
    coalesce(inner_vlan, 1) AS vlan
FROM service_logins LEFT JOIN settings ON nas_id = device_id
WHERE archived = 0
