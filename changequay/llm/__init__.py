"""Text corpus preprocessing for language model training.

| Module | Purpose |
| --- | --- |
| ``urls`` | URL filtering with rules and a blocklist of any size. |
| ``extraction`` | Main content extraction from web pages. |
| ``language`` | Language identification from text, markup and URL. |
| ``quality`` | Quality filtering for text that resembles natural prose in its language. |
| ``toxicity`` | Toxicity scoring. |
| ``merkle`` | Text comparison: equality, similarity and diffs. |
| ``near_duplicates`` | Near-duplicate document clustering. |
| ``substrings`` | Detection of substrings duplicated from earlier documents. |
| ``mixing`` | Document sampling for a data mixture with given source weights. |
| ``bpe`` | Byte-pair encoding and decoding. |

``queries`` applies each module to a directory of tables. Unless documented otherwise, words are delimited
by ASCII whitespace, null text is treated as empty, and an output column replaces an input column of the
same name. No other column names are reserved.

Task code is pickled by value with each job, so the package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
