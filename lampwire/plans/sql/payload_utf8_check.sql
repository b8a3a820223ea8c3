SELECT landing_id, CAST(octet_length(payload) AS INTEGER) AS n_bytes,
       coalesce(payload IS NOT NULL AND try(decode(payload)) IS NOT NULL, false) AS valid,
       try(decode(payload)) AS text
FROM device_messages
