{{latest_royalty_rows}}
