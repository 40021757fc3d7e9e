"""Preparing text corpora for language-model training: archives, language and
quality scores, duplicate removal, decontamination, secrets, chats and mixing.

Every module holds one operator over DataFrames and, last, the function that
runs it over the tables of a folder. Nothing else in the library imports this
package.
"""
