-- One tab-separated line per service.
SELECT concat(
    uid, chr(9), ((ip >> 24) & 255) || '.' || ((ip >> 16) & 255) || '.' || ((ip >> 8) & 255) || '.' || (ip & 255),
    chr(9), regexp_replace(mac, '[\t\r\n]', ' ', 'g')
) AS line
FROM service_logins
