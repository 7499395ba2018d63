-- uses: conformed_wires
SELECT DISTINCT * FROM conformed_wires
