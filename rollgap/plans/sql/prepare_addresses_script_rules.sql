SELECT * FROM ({prepare_addresses key_rules=script_rules})
