"""Record layouts of the road-incident data and the presets built on them.

Three record kinds share the key ``accident_index``: an accident report, the
vehicles involved and the casualties. Positional text files carry them as
comma-separated lines with a fixed field order and no header; the analysis
extract carries them as typed tables whose column names match the layouts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

KEY = "accident_index"


@dataclass(frozen=True)
class RecordLayout:
    """One positional record kind: its field names in order and which are integers."""

    kind: str
    columns: tuple[str, ...]
    int_positions: tuple[int, ...]

    @property
    def n_fields(self) -> int:
        return len(self.columns)

    def field_type(self, position: int) -> T.DataType:
        return T.IntegerType() if position in self.int_positions else T.StringType()

    @property
    def schema(self) -> T.StructType:
        """Typed schema of the loaded records: integers as INT, everything else as exact text."""
        return T.StructType(
            [T.StructField(name, self.field_type(i), True) for i, name in enumerate(self.columns)]
        )


# Accident report fields in file order (32).
ACCIDENT_COLUMNS = (
    "accident_index",
    "location_easting_osgr",
    "location_northing_osgr",
    "longitude",
    "latitude",
    "police_force",
    "accident_severity",
    "number_of_vehicles",
    "number_of_casualties",
    "date",
    "day_of_week",
    "time",
    "local_authority_district",
    "local_authority_highway",
    "first_road_class",
    "first_road_number",
    "road_type",
    "speed_limit",
    "junction_detail",
    "junction_control",
    "second_road_class",
    "second_road_number",
    "pedestrian_crossing_human_control",
    "pedestrian_crossing_physical_facilities",
    "light_conditions",
    "weather_conditions",
    "road_surface_conditions",
    "special_conditions_at_site",
    "carriageway_hazards",
    "urban_or_rural_area",
    "did_police_officer_attend_scene_of_accident",
    "lsoa_of_accident_location",
)

# Vehicle fields in file order (23).
VEHICLE_COLUMNS = (
    "accident_index",
    "vehicle_reference",
    "vehicle_type",
    "towing_and_articulation",
    "vehicle_manoeuvre",
    "vehicle_location_restricted_lane",
    "junction_location",
    "skidding_and_overturning",
    "hit_object_in_carriageway",
    "vehicle_leaving_carriageway",
    "hit_object_off_carriageway",
    "first_point_of_impact",
    "was_vehicle_left_hand_drive",
    "journey_purpose_of_driver",
    "sex_of_driver",
    "age_of_driver",
    "age_band_of_driver",
    "engine_capacity",
    "propulsion_code",
    "age_of_vehicle",
    "driver_imd_decile",
    "driver_home_area_type",
    "vehicle_imd_decile",
)

# Casualty fields in file order (16).
CASUALTY_COLUMNS = (
    "accident_index",
    "vehicle_reference",
    "casualty_reference",
    "casualty_class",
    "sex_of_casualty",
    "age_of_casualty",
    "age_band_of_casualty",
    "casualty_severity",
    "pedestrian_location",
    "pedestrian_movement",
    "car_passenger",
    "bus_or_coach_passenger",
    "pedestrian_road_maintenance_worker",
    "casualty_type",
    "casualty_home_area_type",
    "casualty_imd_decile",
)

# Zero-based positions parsed as 32-bit integers in the positional files.
ACCIDENT = RecordLayout("accident", ACCIDENT_COLUMNS, (6, 7, 8, 17))
VEHICLE = RecordLayout("vehicle", VEHICLE_COLUMNS, (15, 17, 19, 20))
CASUALTY = RecordLayout("casualty", CASUALTY_COLUMNS, (5, 7, 15))

LAYOUTS: tuple[RecordLayout, ...] = (ACCIDENT, VEHICLE, CASUALTY)
LAYOUT_BY_KIND = {layout.kind: layout for layout in LAYOUTS}

# Table names of the stored record tables, by record kind.
TABLE_BY_KIND = {"accident": "accidents", "vehicle": "vehicles", "casualty": "casualties"}

# Name given to the casualty's own vehicle_reference in the joined table, so that
# the joined table has unique column names.
CASUALTY_VEHICLE_REFERENCE = "casualty_vehicle_reference"

# Ten accident columns whose distributions and pairwise distributions are profiled.
PROFILE_COLUMNS = (
    "accident_severity",
    "number_of_vehicles",
    "number_of_casualties",
    "road_type",
    "junction_detail",
    "pedestrian_crossing_physical_facilities",
    "light_conditions",
    "weather_conditions",
    "carriageway_hazards",
    "did_police_officer_attend_scene_of_accident",
)


@dataclass(frozen=True)
class Study:
    """A regression study: which table, which label, which features in order."""

    name: str
    table: str
    label: str
    features: tuple[str, ...]


# Predict accident severity from the coded road and weather conditions.
SEVERITY_STUDY = Study(
    "severity",
    "accident_records",
    "accident_severity",
    (
        "number_of_vehicles",
        "number_of_casualties",
        "day_of_week",
        "road_type",
        "speed_limit",
        "junction_detail",
        "junction_control",
        "pedestrian_crossing_human_control",
        "pedestrian_crossing_physical_facilities",
        "light_conditions",
        "weather_conditions",
        "road_surface_conditions",
        "special_conditions_at_site",
        "carriageway_hazards",
        "urban_or_rural_area",
        "did_police_officer_attend_scene_of_accident",
    ),
)

# Predict the casualty class (driver, passenger, pedestrian) from where and how the casualty was.
CASUALTY_CLASS_STUDY = Study(
    "casualty_class",
    "casualty_records",
    "casualty_class",
    (
        "pedestrian_location",
        "pedestrian_movement",
        "car_passenger",
        "pedestrian_road_maintenance_worker",
        "casualty_type",
    ),
)

# Settings tried when tuning the linear model on the square-root label.
TUNING_ELASTIC_NET = (0.0, 0.8, 1.0)
TUNING_REG = (0.1, 0.3, 0.5)
TUNING_MAX_ITER = (20, 30)

# Text columns of the analysis extract; every other column there is numeric.
ANALYSIS_TEXT_COLUMNS = frozenset(
    {"accident_index", "date", "time", "local_authority_highway", "lsoa_of_accident_location"})
# Floating-point columns of the analysis extract.
ANALYSIS_DOUBLE_COLUMNS = frozenset({"longitude", "latitude"})

# The accidents of the analysis extract as a table: coded columns as integers.
ACCIDENT_TABLE = T.StructType([
    T.StructField(c, T.StringType() if c in ANALYSIS_TEXT_COLUMNS else T.DoubleType() if c in ANALYSIS_DOUBLE_COLUMNS else T.IntegerType())
    for c in ACCIDENT_COLUMNS])
