"""DataFrame-to-DataFrame transformations, independent of input and output paths.

Functions that build a large constant expression are cached, since each expression node costs a
call into the JVM.
"""
