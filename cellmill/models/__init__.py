"""Cell type classifiers that train on distributed data.

Spark ML implementations are used where available. Boosting and the SVM are fitted by summing statistics over
row blocks, naive Bayes by aggregation, and k-nearest neighbors by a k-NN join. The random forest and neural
networks train on at most `max_training_rows` labeled rows, without downsampling rare classes.
"""

from cellmill.models.adaboost import AdaBoost
from cellmill.models.bayes import NaiveBayes
from cellmill.models.boosting import GradientBoosting
from cellmill.models.networks import NeuralNetwork, NetworkConfig
from cellmill.models.spark_ml import DecisionTree, LogisticRegression, RandomForest
from cellmill.models.svm import KernelSvm
from cellmill.models.training import Classifier
from cellmill.models.voting import NearestNeighbors

CLASSIFIERS: dict[str, Classifier] = {
    "gradient_boosting": GradientBoosting(),
    "random_forest": RandomForest(),
    "logistic_regression": LogisticRegression(),
    "convolutional_network": NeuralNetwork(
        NetworkConfig(
            filters=(64, 32), hidden=(64, 32), dropout=(0.0, 0.3, 0.5), epochs=30
        )
    ),
    "deep_network": NeuralNetwork(
        NetworkConfig(hidden=(128, 64, 32), dropout=(0.3, 0.2, 0.1), epochs=50)
    ),
    "neural_network": NeuralNetwork(
        NetworkConfig(
            hidden=(100, 50),
            epochs=500,
            batch_size=200,
            penalty=1e-4,
            min_progress=1e-4,
        )
    ),
    "adaboost": AdaBoost(),
    "kernel_svm": KernelSvm(),
    "decision_tree": DecisionTree(),
    "nearest_neighbors": NearestNeighbors(),
    "naive_bayes": NaiveBayes(),
}
"""The eleven classifiers compared in benchmarks, with their default hyperparameters."""
