"""Names, labels and parameter grids of the forest-cover data set."""

from __future__ import annotations

# The ten measurement columns of a map cell, in stored order.
MEASUREMENTS = [
    "Elevation",
    "Aspect",
    "Slope",
    "Horizontal_Distance_To_Hydrology",
    "Vertical_Distance_To_Hydrology",
    "Horizontal_Distance_To_Roadways",
    "Hillshade_9am",
    "Hillshade_Noon",
    "Hillshade_3pm",
    "Horizontal_Distance_To_Fire_Points",
]

HILLSHADES = ["Hillshade_9am", "Hillshade_Noon", "Hillshade_3pm"]

LABEL = "Cover_Type"
N_REGIONS = 4
N_SOILS = 40

# Indicator names as they appear in the raw field files (numbered from 1).
RAW_REGION_COLS = [f"Wilderness_Area{i}" for i in range(1, N_REGIONS + 1)]
RAW_SOIL_COLS = [f"Soil_Type{i}" for i in range(1, N_SOILS + 1)]

# Indicator names used by the models (numbered from 0).
REGION_COLS = [f"Wilderness_Area_{i}" for i in range(N_REGIONS)]
SOIL_COLS = [f"Soil_Type_{i}" for i in range(N_SOILS)]

# The 54 features and 55 columns of the wide training shape.
WIDE_FEATURES = MEASUREMENTS + REGION_COLS + SOIL_COLS
WIDE_COLUMNS = WIDE_FEATURES + [LABEL]
RAW_WIDE_COLUMNS = MEASUREMENTS + RAW_REGION_COLS + RAW_SOIL_COLS + [LABEL]

# Bookkeeping columns of the observation feed, before the measurements.
FEED_KEYS = ["obs_id", "survey_tile", "source_file", "surveyed_at", "loaded_at"]
FEED_COLUMNS = FEED_KEYS + RAW_WIDE_COLUMNS

# Compact shape: one index per one-hot group.
REGION_INDEX = "wilderness"
SOIL_INDEX = "soil"
COMPACT_FEATURES = MEASUREMENTS + [REGION_INDEX, SOIL_INDEX]

# Wilderness region names, in the order of Wilderness_Area1..4.
REGION_NAMES = ["Rawah", "Neota", "Comanche Peak", "Cache la Poudre"]

# Species names of cover types 1 to 7, in label order.
SPECIES_NAMES = [
    "Spruce/Fir",
    "Lodgepole Pine",
    "Ponderosa Pine",
    "Cottonwood/Willow",
    "Aspen",
    "Douglas-fir",
    "Krummholz",
]
LABELS = [float(i) for i in range(1, len(SPECIES_NAMES) + 1)]

# Repeatable split: seed and training share.
SPLIT_SEED = 42
TRAIN_FRACTION = 0.9
# Hold-out inside the training part, used by the grid searches.
VALIDATION_SEED = 7
VALIDATION_FRACTION = 0.1
SAMPLE_SIZE = 250_000
SAMPLE_SEED = 42

# Default decision tree (Spark's defaults).
TREE_DEFAULTS = {"impurity": "gini", "maxDepth": 5, "maxBins": 32}

# Fixed settings of the tuned random forest.
FOREST_DEFAULTS = {"impurity": "entropy", "maxDepth": 20, "maxBins": 300}

# Tree grid: impurity slowest, then maxDepth, maxBins, minInfoGain fastest.
TREE_GRID = {
    "impurity": ["gini", "entropy"],
    "maxDepth": [1, 20],
    "maxBins": [40, 300],
    "minInfoGain": [0.0, 0.05],
}

# Forest grid: minInfoGain slowest, numTrees fastest.
FOREST_GRID = {
    "minInfoGain": [0.0, 0.05],
    "numTrees": [1, 10],
}

# A feature slot with at most this many distinct values is categorical.
MAX_CATEGORIES = 40

# Marker that starts every report line written by the benchmark runs.
REPORT_MARK = "••• |"
