-- The last update of each installation.
FROM register_updates
QUALIFY row_number() OVER (PARTITION BY installation_id ORDER BY changed_at DESC, update_id DESC) = 1
