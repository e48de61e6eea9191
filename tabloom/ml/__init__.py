"""Fitted features, MLlib models, nearest neighbours, stored trees and the model store."""
