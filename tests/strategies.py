"""Hypothesis strategies for comment bodies that exercise the text cleaner's special cases."""

from hypothesis import HealthCheck, settings
from hypothesis import strategies as st

FRAGMENTS = [
    *"[[]])(.,;?!_'-/   \t\n\r",
    *"abé½İΣ你\U0001d41b\U0001f525\u0301 ",
    *(
        "](http://a.b)",
        "](https://",
        "](http://x",
        ".c",
        "http",
        "://",
        "www",
        "A",
        "dont",
        "Well",
    ),
]

bodies = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
batches = st.lists(bodies | st.none(), min_size=60, max_size=100)

# Keep max_examples low: each example is a full batch and triggers a Spark job.
batch_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
