"""Preparing text corpora for language-model training.

Extraction, filtering, duplicate and leak detection, redaction and tokenising
of large document tables, each as a Spark job of its own.  Nothing else in the
package depends on this subpackage.
"""
