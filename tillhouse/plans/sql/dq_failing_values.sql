SELECT * FROM tested_values WHERE failures > 0
