"""Default values for collection and search options."""

COLLECTION = "DefaultCollection"
MODEL_NAME = "default"
METRIC = "l2"
SEARCH_TYPE = "similarity"
K = 4
FETCH_K = 20
LAMBDA_MULT = 0.5
EF_SEARCH = 10

RETRIEVER_OPTIONS = {
    "search_type": SEARCH_TYPE,
    "k": K,
    "fetch_k": FETCH_K,
    "lambda_mult": LAMBDA_MULT,
    "ef_search": None,
    "metadata_filter": None,
}

METRICS = ("l2", "ip", "cosine")
SEARCH_TYPES = ("similarity", "mmr", "filter")
