-- The column msg_value as JSON if it is a well-formed object, else null.
CASE WHEN json_valid(msg_value) THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END END
