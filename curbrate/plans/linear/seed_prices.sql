SELECT DISTINCT system_code_number AS lot_id, 10::DOUBLE AS price FROM lot_readings
