"""JSON serialization for the responses of the two services."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def json_object(**fields: Column) -> Column:
    """Serialize the fields to a JSON object string with explicit nulls and ISO 8601 timestamps."""
    aliased_columns = [value.alias(name) for name, value in fields.items()]
    return F.to_json(F.struct(*aliased_columns), _JSON_OPTIONS)
