"""Label values used in catalogs and design plans, written in Spanish for their end users."""

# Table classes.
FACT_CLASS = "HECHO"
DIMENSION_CLASS = "DIMENSION"
OTHER_CLASS = "OTRO"

# Relationship classes.
BUSINESS_RELATIONSHIP = "negocio"
TECHNICAL_RELATIONSHIP = "tecnica"

# Entity kinds.
FACT = "fact"
DIMENSION = "dimension"
OTHER_KIND = "referencia"
UNKNOWN_KIND = "desconocida"

# Confidence levels for inferred keys.
HIGH = "alta"
MEDIUM = "media"

# Partition strategies and granularities.
NO_PARTITION = "sin_particion"
TIME_PARTITION = "particion_tiempo"
LIGHT_TIME_PARTITION = "particion_tiempo_liviana"
MONTHLY = "mensual"
QUARTERLY = "trimestral"

# History tracking policies.
APPEND_ONLY = "append_only"
SCD_TYPE_2 = "scd2"
SCD_TYPE_1 = "scd1"
NO_HISTORY = "sin_historizacion"
