"""Feature preprocessing, ridge regression, extremely randomized trees and model evaluation."""
