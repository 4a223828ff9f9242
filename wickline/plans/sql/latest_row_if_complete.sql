-- uses: latest_complete_row
SELECT * EXCLUDE (bars_behind) FROM latest_complete_row WHERE bars_behind = 0
