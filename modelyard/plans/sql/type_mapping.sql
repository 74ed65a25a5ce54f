SELECT unnest(labels) AS label, mapped_type
FROM (VALUES
    (['int64', 'whole number'], 'bigint'),
    (['int32'], 'int'),
    (['int16'], 'smallint'),
    (['int8'], 'tinyint'),
    (['double', 'decimal number'], 'double'),
    (['decimal', 'fixed decimal number'], 'decimal(38,10)'),
    (['currency'], 'decimal(18,4)'),
    (['string', 'variant', 'text'], 'string'),
    (['boolean', 'true/false'], 'boolean'),
    (['datetime'], 'timestamp'),
    (['duration'], 'interval'),
    (['date'], 'date'),
    (['time'], 'time'),
    (['binary'], 'binary')
) AS types (labels, mapped_type)
