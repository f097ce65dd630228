"""Declared schemas and the fixed vocabularies of the gauge data.

Types are always declared, never inferred: site codes are text whose
leading zeros are significant, and inference would turn them into numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five stored measures, in storage order.
MEASURES = ["discharge", "gage_height", "stream_elevation", "temperature", "dissolved_oxygen"]

# Service parameter code of each stored measure.
PARAMETER_CODES = {
    "discharge": "00060",
    "gage_height": "00065",
    "stream_elevation": "63160",
    "temperature": "00010",
    "dissolved_oxygen": "00300",
}

# Suspended-sediment parameter codes, fetched as daily values only.
SEDIMENT_CODES = ["80154", "80155"]

# Marker for a measure the site lacks or that was absent that day.
SENTINEL = -999.0

# Marker the service uses for a reading with no data.
NO_DATA = -999999.0

WATERDATA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    ]
)

SITELOCATIONS = T.StructType(
    [
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("state", T.StringType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("parameter_codes", T.ArrayType(T.StringType())),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "waterdata": WATERDATA,
    "sitelocations": SITELOCATIONS,
    "payloads": PAYLOADS,
}

# The parts of a service response the loaders read. Leaves are text so that
# an unexpected number or null never voids a whole body; numbers are cast
# where they are used.
_CODE_LIST = T.ArrayType(T.StructType([T.StructField("value", T.StringType())]))
BODY = T.StructType(
    [
        T.StructField(
            "value",
            T.StructType(
                [
                    T.StructField(
                        "timeSeries",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField(
                                        "sourceInfo",
                                        T.StructType(
                                            [
                                                T.StructField("siteName", T.StringType()),
                                                T.StructField("siteCode", _CODE_LIST),
                                                T.StructField(
                                                    "geoLocation",
                                                    T.StructType(
                                                        [
                                                            T.StructField(
                                                                "geogLocation",
                                                                T.StructType(
                                                                    [
                                                                        T.StructField("latitude", T.StringType()),
                                                                        T.StructField("longitude", T.StringType()),
                                                                    ]
                                                                ),
                                                            )
                                                        ]
                                                    ),
                                                ),
                                            ]
                                        ),
                                    ),
                                    T.StructField(
                                        "variable",
                                        T.StructType(
                                            [
                                                T.StructField("variableCode", _CODE_LIST),
                                                T.StructField("variableDescription", T.StringType()),
                                            ]
                                        ),
                                    ),
                                    T.StructField(
                                        "values",
                                        T.ArrayType(
                                            T.StructType(
                                                [
                                                    T.StructField(
                                                        "value",
                                                        T.ArrayType(
                                                            T.StructType(
                                                                [
                                                                    T.StructField("value", T.StringType()),
                                                                    T.StructField("dateTime", T.StringType()),
                                                                ]
                                                            )
                                                        ),
                                                    )
                                                ]
                                            )
                                        ),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
    ]
)

# The modelling frame: clean readings joined to their site.
MODELLING_COLUMNS = [
    "site_code",
    "date",
    *MEASURES,
    "latitude",
    "longitude",
    "state",
]

# The 56 derived model inputs, by family, in model order.
CALENDAR_FEATURES = ["year", "month", "day_of_year", "day_of_week", "week_of_year", "season"]
CYCLICAL_FEATURES = ["day_of_year_sine", "day_of_year_cosine", "month_sine", "month_cosine"]
LAGS = [1, 7, 14, 30]
ROLLING_WINDOWS = [7, 14, 30]
LAG_FEATURES = [f"gage_height_lag_{k}" for k in LAGS]
ROLLING_FEATURES = [
    f"gage_height_rolling_{stat}_{w}" for w in ROLLING_WINDOWS for stat in ("mean", "std", "min", "max")
]
DELTA_FEATURES = [f"gage_height_delta_{k}d" for k in LAGS]
TREND_FEATURES = ["gage_height_trend_7d"]
CLIMATOLOGY_STATS = [
    "gage_h_climate_mean",
    "gage_h_climate_std",
    "gage_h_climate_min",
    "gage_h_climate_max",
    "gage_h_climate_quant_25",
    "gage_h_climate_quant_75",
]
CLIMATOLOGY_FEATURES = [*CLIMATOLOGY_STATS, "gage_height_anomaly", "gage_height_z_score"]
SITE_STATS = [
    "site_gage_height_mean",
    "site_gage_height_std",
    "site_gage_height_min",
    "site_gage_height_max",
    "site_elevation",
    "site_latitude",
    "site_longitude",
]
GEO_FEATURES = ["latitude_sine", "latitude_cosine", "longitude_sine", "longitude_cosine"]
SITE_FEATURES = [*SITE_STATS, "site_gage_height_seasonality", *GEO_FEATURES, "distance_from_centroid"]
TEMPERATURE_FEATURES = ["temperature_lag_1", "temperature_rolling_7", "temp_above_freezing"]
ENCODING_FEATURES = ["encoded_site_code"]

DERIVED_FEATURES = [
    *CALENDAR_FEATURES,
    *CYCLICAL_FEATURES,
    *LAG_FEATURES,
    *ROLLING_FEATURES,
    *DELTA_FEATURES,
    *TREND_FEATURES,
    *CLIMATOLOGY_FEATURES,
    *SITE_FEATURES,
    *TEMPERATURE_FEATURES,
    *ENCODING_FEATURES,
]

# The two raw measures that enter the model directly.
RAW_FEATURES = ["gage_height", "stream_elevation"]

# All 58 model inputs in model order.
FEATURE_NAMES = [*RAW_FEATURES, *DERIVED_FEATURES]

FEATURE_FRAME = T.StructType(
    [
        T.StructField("site_code", T.StringType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("derived", T.ArrayType(T.DoubleType())),
    ]
)

SPLITS = ["train", "validation", "test"]
